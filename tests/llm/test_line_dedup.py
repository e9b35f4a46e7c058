import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.llm import queries
from roadlens.llm.line_dedup import (
    dedup_lines,
    iter_deletion_variants,
    find_duplicate_lines,
    is_within_edit_distance,
)
from tests.llm.support import (
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(texts, max_edits):
    """Deduplicate each line against all earlier ones. Return (remaining text, removed line numbers) by document ID."""
    seen_by_length, results = defaultdict(set), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines, removed_line_nos = [], []
        for line_no, line in enumerate(text.split("\n")):
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            if line.strip() and any(
                is_within_edit_distance(line, other, max_edits)
                for n in lengths
                for other in seen_by_length[n]
            ):
                removed_line_nos.append(line_no)
            else:
                retained_lines.append(line)
            if line.strip():
                seen_by_length[len(line)].add(line)
        results[doc_id] = ("\n".join(retained_lines), removed_line_nos)
    return results


def collect_results(df):
    return {
        doc_id: (row.text, row.removed_lines)
        for doc_id, row in collect_by_id(df).items()
    }


@settings(deadline=None, max_examples=400)
@given(st.text("ab😀", max_size=6), st.text("ab😀", max_size=6), st.integers(0, 3))
def test_lines_share_deletion_variant_iff_within_edit_distance(left, right, max_edits):
    keys = (set(), set())
    for line_indices, variants in iter_deletion_variants(
        pa.array([left, right]), max_edits
    ):
        for line_index, variant in zip(line_indices, variants):
            keys[line_index].add(variant)
    assert (
        bool(keys[0] & keys[1])
        == is_within_edit_distance(left, right, max_edits)
        == (levenshtein(left, right) <= max_edits)
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def mutate(line):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "é", " "])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    base_lines = [
        "".join(rng.choices("abcdé😀", k=rng.randint(0, 16))) for _ in range(400)
    ]
    texts = [
        "\n".join(mutate(rng.choice(base_lines)) for _ in range(10)) for _ in range(100)
    ]
    assert collect_results(
        dedup_lines(make_documents(spark, texts), max_edits)
    ) == brute_force_line_dedup(dict(enumerate(texts)), max_edits)


def test_duplicate_line_references_earlier_occurrence(spark):
    docs_df = make_documents(
        spark,
        [(9, "Page 2 of 30\nPage 1 of 3"), (4, "Contents\nPage 1 of 3\nPage 2 of 3")],
    )
    duplicates = find_duplicate_lines(docs_df).collect()
    actual = {
        (row.doc_id, row.line_no): (row.earlier.doc_id, row.earlier.line_no)
        for row in duplicates
    }
    assert actual == {(4, 2): (4, 1), (9, 0): (4, 2), (9, 1): (4, 1)}


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 30_000)
    repeated_text = "\n".join(["the same line"] * 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n\n"),
        (4, long_text),
        (5, f"{long_text[:99_999]}#{long_text[99_999:]}\nend"),
        (6, repeated_text),
    ]
    rows += [
        (7, "twice\ntwice"),
        (7, "twice\ntwice"),
        (8, "twice"),
        (8, "other text"),
        (None, "twice"),
    ]
    results = dedup_lines(with_clashing_columns(make_documents(spark, rows))).collect()

    expected = [
        *rows[:4],
        (5, "end"),
        (6, "the same line"),
        (7, "twice"),
        (7, "twice"),
        (8, ""),
        *rows[-2:],
    ]
    assert Counter((row.doc_id, row.text) for row in results) == Counter(expected)
    assert {(row.line, row.version) for row in results} == {("own line", "own version")}


def test_handles_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).count() == 0


def test_corpus_line_dedup_matches_brute_force(spark, sample, corpus):
    expected = brute_force_line_dedup(
        {doc_id: row.text for doc_id, row in corpus.items()}, 1
    )
    assert collect_results(queries.deduplicated_lines(spark, sample.folder)) == expected
