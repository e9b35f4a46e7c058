import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from roadlens.llm import queries
from roadlens.llm.passage_dedup import dedup_passages
from tests.llm.support import (
    collect_by_id,
    make_documents,
    random_text,
    reference_shingles,
    with_clashing_columns,
    reference_words,
)


def strip_spans(text, spans):
    for span in reversed(spans):
        text = text[: span.start] + text[span.end :]
    return text


def test_line_level_dedup_matches_brute_force(spark):
    rng, seen, expected = random.Random(1), set(), {}
    texts = [
        "".join(rng.choices("abÉé   ,\n", k=rng.randint(0, 120))) for _ in range(150)
    ]
    for doc_id, text in enumerate(texts):
        expected[doc_id] = ""
        for line in text.splitlines(keepends=True):
            words = tuple(reference_words(line))
            expected[doc_id] += "" if len(words) >= 2 and words in seen else line
            seen.add(words)

    results = collect_by_id(
        dedup_passages(make_documents(spark, texts), min_words=2, passage_words=None)
    )

    assert {doc_id: row.text for doc_id, row in results.items()} == expected
    assert all(
        strip_spans(texts[doc_id], row.removed_spans) == row.text
        for doc_id, row in results.items()
    )
    assert all(
        row.removed_chars == len(texts[doc_id]) - len(row.text)
        for doc_id, row in results.items()
    )


def test_paragraph_dedup_ignores_line_wrapping(spark):
    texts = [
        "One two\nthree four.\n\nFive six",
        "Intro here\n\n* ONE, two three\nfour!\n\nOne two\n",
    ]
    results = collect_by_id(
        dedup_passages(
            make_documents(spark, texts), "paragraph", min_words=1, passage_words=None
        )
    )
    assert [results[0].text, results[1].text] == [texts[0], "Intro here\n\n\nOne two\n"]
    assert [tuple(span) for span in results[1].removed_spans] == [(12, 35, 0)]


def test_detects_duplicate_passage_at_any_offset_within_line(spark):
    passage = random_text(1, 50)
    short_passage = random_text(2, 39)
    texts = [
        f"{random_text(100 + n, n)} {passage} {random_text(200 + n, 9)} {short_passage} {random_text(300 + n, 9)}"
        for n in range(60)
    ]
    results = collect_by_id(dedup_passages(make_documents(spark, texts)))

    assert results.pop(0).text == texts[0]
    for doc_id, row in results.items():
        (span,) = row.removed_spans
        assert (texts[doc_id][span.start : span.end], span.source_id) == (passage, 0)


def test_fully_removes_long_duplicates_in_overlapping_excerpts(spark):
    rng = random.Random(3)
    source_words = random_text(1, 1500).split()

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return " ".join(
            [
                *source_words[start : start + rng.randint(30, 140)],
                f"x{rng.getrandbits(40)}",
            ]
        )

    def find_duplicate_positions(size):
        seen, positions = set(), set()
        for doc_id, text in enumerate(texts):
            for start, shingle in enumerate(reference_shingles(text, size)):
                positions.update(
                    (doc_id, word_index)
                    for word_index in range(start, start + size * (shingle in seen))
                )
                seen.add(shingle)
        return positions

    texts = [", ".join(sample_excerpt() for _ in range(4)) for _ in range(25)]
    removed_positions = {
        (doc_id, word_index)
        for doc_id, row in collect_by_id(
            dedup_passages(make_documents(spark, texts))
        ).items()
        for span in row.removed_spans
        for word_index in range(
            *(
                len(reference_words(texts[doc_id][:offset]))
                for offset in (span.start, span.end)
            )
        )
    }
    assert (
        set()
        < find_duplicate_positions(50)
        <= removed_positions
        <= find_duplicate_positions(40)
    )


def test_retains_passage_in_best_ranked_document(spark):
    docs_df = make_documents(spark, [random_text(1, 60)] * 4).withColumn(
        "age", expr("get(array(NULL, 7, 3, 3), int(doc_id))")
    )
    results = collect_by_id(dedup_passages(docs_df, rank="age"))
    assert [bool(results[doc_id].text) for doc_id in range(4)] == [
        False,
        False,
        True,
        False,
    ]
    assert results[0].removed_spans[0].source_id == 2


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    line = random_text(2, 45)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n?\n"),
        (4, long_text),
        (None, long_text),
        (5, long_text.upper()),
    ]
    rows += [(6, f"{line}\n{line}"), (6, f"{line}\n{line}")]
    results = dedup_passages(
        with_clashing_columns(make_documents(spark, rows))
    ).collect()

    expected = [*rows[:5], (5, ""), (6, f"{line}\n"), (6, f"{line}\n")]
    assert Counter((row.doc_id, row.text) for row in results) == Counter(expected)
    assert {(row.start, row.digest) for row in results} == {("own start", "own digest")}


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert dedup_passages(make_documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_words <= passage_words"):
        dedup_passages(make_documents(spark, []), min_words=60)


def test_corpus_dedup_removes_long_duplicates_and_preserves_other_text(
    spark, sample, corpus
):
    def find_docs_with_duplicates(size):
        seen, doc_ids = set(), set()
        for doc_id, row in sorted(corpus.items()):
            for shingle in reference_shingles(row.text, size):
                if len(shingle) == size and hash(shingle) in seen:
                    doc_ids.add(doc_id)
                seen.add(hash(shingle))
        return doc_ids

    results = collect_by_id(queries.deduplicated_passages(spark, sample.folder))
    assert (
        set()
        < find_docs_with_duplicates(50)
        <= {doc_id for doc_id, row in results.items() if row.removed_spans}
        <= find_docs_with_duplicates(40)
    )
    assert all(
        strip_spans(row.text, results[doc_id].removed_spans) == results[doc_id].text
        for doc_id, row in corpus.items()
    )
