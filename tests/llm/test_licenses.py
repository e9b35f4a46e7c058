import random

import pyarrow as pa
import pytest

from roadlens.llm import queries
from roadlens.llm.licenses import TemplateIndex, compute_min_bands, scan_licenses
from roadlens.llm.notices import NOTICES
from roadlens.llm.words import split_words
from tests.llm.support import (
    collect_by_id,
    make_documents,
    replace_words,
    random_text,
    reference_shingles,
    with_clashing_columns,
)


def build_template_index(templates):
    return TemplateIndex(
        templates,
        min_containment=0.8,
        shingle_words=3,
        rows_per_band=2,
        miss_probability=1e-4,
    )


def best_containment(template, text):
    template_shingles = reference_shingles(template, 3)
    shingles = reference_shingles(text, 3)
    overlaps = (
        len(
            set(template_shingles).intersection(
                shingles[start : start + len(template_shingles)]
            )
        )
        for start in range(len(shingles))
    )
    return max(overlaps) / len(set(template_shingles))


@pytest.mark.parametrize("similarity, rows", [(0.25, 2), (0.5, 3), (0.9, 1)])
def test_band_count_is_minimal_for_target_miss_probability(similarity, rows):
    num_bands = compute_min_bands(similarity, rows, 1e-4)
    assert (
        (1 - similarity**rows) ** num_bands
        <= 1e-4
        < (1 - similarity**rows) ** (num_bands - 1)
    )


@pytest.mark.parametrize("words", [3, 4, 6, 8, 11, 12, 20, 35, 36, 150])
def test_scan_matches_brute_force_sliding_window(words):
    rng = random.Random(words)
    template = random_text(words, words)
    texts = [
        f"{random_text(1000 + n, n)} {replace_words(template, rng.randint(0, 1 + words // 10), n)} {random_text(2000 + n, n % 3 * 20)}"
        for n in range(150)
    ]
    expected_scores = [best_containment(template, text) for text in texts]
    results = build_template_index([("own", template)]).scan(pa.array(texts))
    assert [[match[1] for match in matches] for matches in results] == [
        [score] * (score >= 0.8) for score in expected_scores
    ]


def test_lsh_returns_few_candidates_for_unrelated_text():
    shingles = split_words(
        pa.array([random_text(seed, 500) for seed in range(100)])
    ).shingles(3)
    assert len(build_template_index(NOTICES).candidates(*shingles)) <= 2


def test_each_notice_matches_only_its_own_license():
    results = build_template_index(NOTICES).scan(
        pa.array(
            [
                f"{random_text(1, 30)}\n{text}.\n{random_text(2, 30)}"
                for _, text in NOTICES
            ]
        )
    )
    assert [[match[:2] for match in matches] for matches in results] == [
        [(name, 1)] for name, _ in NOTICES
    ]


def test_handles_edge_case_rows_and_reports_match_offsets(spark):
    long_text = f"{random_text(1, 200_000)} ALL RIGHTS\nRESERVED; parts are under the MIT license"
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, long_text),
        (5, "CC BY-SA 4.0"),
        (5, "CC BY-SA 4.0"),
        (None, "x"),
    ]
    scanned_df = scan_licenses(with_clashing_columns(make_documents(spark, rows)))
    results = collect_by_id(scanned_df)

    assert scanned_df.count() == len(rows) and results[1].start == "own start"
    assert {
        doc_id: row.license for doc_id, row in results.items() if row.license_matches
    } == {4: "MIT", 5: "CC-BY-SA-4.0"}
    spans = [long_text[match.start : match.end] for match in results[4].license_matches]
    assert spans == ["under the MIT license", "ALL RIGHTS\nRESERVED"]


def test_handles_empty_inputs_and_rejects_short_templates(spark):
    assert scan_licenses(make_documents(spark, [])).count() == 0
    assert (
        scan_licenses(make_documents(spark, ["All rights reserved"]), templates=[])
        .first()
        .license
        is None
    )
    with pytest.raises(ValueError, match="needs 3 words"):
        build_template_index([("MIT", "MIT License")])


def test_corpus_licenses_match_substring_search(spark, sample, corpus):
    phrases = {
        "MIT": "mit license",
        "Apache-2.0": "apache license",
        "GPL-3.0-only": "general public license",
        "CC-BY-NC-4.0": "cc by-nc",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
    }
    results = queries.license_scan(spark, sample.folder).collect()
    expected = {
        (doc_id, name)
        for doc_id, row in corpus.items()
        for name, text in phrases.items()
        if text in row.text.lower()
    }
    assert {
        (row.doc_id, match.license) for row in results for match in row.license_matches
    } == expected
    assert len(results) == len(corpus) and len(expected) > 10
