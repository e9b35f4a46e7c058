import numpy as np
import pyarrow as pa
import pytest

from roadlens.llm import decontamination, queries, simhash
from roadlens.llm.decontamination import BenchmarkIndex, MatchConfig, find_contamination
from roadlens.llm.vectors import generate_seeds
from roadlens.operators.rows import create_local_dataframe
from tests.llm.support import (
    collect_by_id,
    make_documents,
    replace_words,
    random_text,
    reference_shingles,
    with_clashing_columns,
    reference_words,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
WHOLE_ITEM_MATCHING = MatchConfig(excerpt_words=None)


def weighted_containment(item, text):
    text_shingles = set(reference_shingles(text, 5))
    weights = [
        (len("".join(shingle).encode()), shingle in text_shingles)
        for shingle in reference_shingles(item, 5)
    ]
    return sum(weight for weight, matched in weights if matched) / sum(
        weight for weight, _ in weights
    )


@pytest.mark.parametrize("size", [1, 8, 255])
def test_window_fingerprints_match_bitwise_majority(size):
    features = generate_seeds(0, 1500)
    counts = simhash.compute_cumulative_bit_counts(features)
    fingerprints = simhash.compute_fingerprints(counts[:-size], counts[size:], size)
    for start in range(0, len(fingerprints), 97):
        window = features[start : start + size].tolist()
        assert fingerprints[start] == sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(f >> bit & 1 for f in window) > size
        )


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed = generate_seeds(0, 200)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 14, replace=False))
        for i in range(4000)
    ]
    probes = np.tile(indexed, 20) ^ np.array(flip_masks, np.uint64)
    matches = {
        pair
        for batch in simhash.HammingIndex(indexed, radius).search(probes)
        for pair in zip(*batch)
    }
    assert matches == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


def test_detects_verbatim_items_of_any_length_at_any_offset():
    items = [
        (num_words, random_text(num_words, num_words))
        for num_words in [*range(5, 80), 226, 230, 260, 1000]
    ]
    index = BenchmarkIndex(items, MatchConfig(radius=0, excerpt_words=None))
    for offset in range(9):
        texts = [
            f"{random_text(5000, offset)} {item.upper()}! {random_text(5001, offset % 2 * 30)}"
            for _, item in items
        ]
        for (item_id, item), text, leaks in zip(
            items, texts, index.scan(pa.array(texts)), strict=True
        ):
            assert [(leak[0], leak[1], text[leak[2] : leak[3]]) for leak in leaks] == [
                (item_id, 1, item.upper())
            ]


def test_detects_edited_items_with_high_recall_and_exact_similarity():
    items = [
        (item_id, random_text(item_id, 40 + item_id % 30)) for item_id in range(400)
    ]
    texts = [
        f"{random_text(900 + n, n % 7)} {replace_words(item, 1 + n % 2 * 5, n)} {random_text(5000 + n, 9)}"
        for n, item in items
    ]
    expected = [
        weighted_containment(item, text) for (_, item), text in zip(items, texts)
    ]
    actual = {
        leak[0]: leak[1]
        for leaks in BenchmarkIndex(items, WHOLE_ITEM_MATCHING).scan(pa.array(texts))
        for leak in leaks
    }

    assert all(
        similarity == pytest.approx(expected[item_id]) and similarity >= 0.8
        for item_id, similarity in actual.items()
    )
    assert len(actual) >= 0.95 * sum(similarity >= 0.8 for similarity in expected) > 150


def test_whole_item_matches_do_not_span_documents():
    words = random_text(1, 40).split()
    halves = pa.array([" ".join(words[:20]), " ".join(words[20:])])
    assert BenchmarkIndex([(1, " ".join(words))], WHOLE_ITEM_MATCHING).scan(halves) == [
        [],
        [],
    ]


@pytest.mark.parametrize("words", [12, 13])
def test_excerpt_threshold_is_13_words_at_any_offset(words):
    item = random_text(1, 60)
    excerpts = [
        " ".join(item.split()[start : start + words]) for start in range(61 - words)
    ]
    texts = [
        f"{random_text(2, offset)} {excerpt} {random_text(3, offset % 2 * 9)}"
        for excerpt in excerpts
        for offset in range(5)
    ]
    similarities = [
        [leak[1] for leak in leaks]
        for leaks in BenchmarkIndex([(1, item)], MatchConfig()).scan(pa.array(texts))
    ]
    assert similarities == [
        [pytest.approx(weighted_containment(item, text))] * (words == 13)
        for text in texts
    ]


@pytest.mark.parametrize("chars_per_pass", [300, 10**6])
def test_handles_edge_case_rows_in_single_or_multiple_passes(spark, chars_per_pass):
    item_a = random_text(1, 20)
    item_b = random_text(2, 45)
    item_c = random_text(3, 8)
    items = [
        (1, item_a),
        (1, item_a),
        (2, item_b),
        (3, item_b),
        (None, item_c),
        (4, None),
        (5, ""),
        (6, "too short to count"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short to count"),
        (4, f"{random_text(4, 200_000)} {item_b} and {item_a}. {item_a}"),
    ]
    rows += [(5, item_a), (5, item_a), (None, item_c)]
    docs_df, benchmark_df = map(
        with_clashing_columns,
        (
            make_documents(spark, rows),
            create_local_dataframe(spark, items, ITEMS_SCHEMA),
        ),
    )

    results = (
        find_contamination(docs_df, benchmark_df, chars_per_pass=chars_per_pass)
        .drop("text")
        .collect()
    )

    assert len(results) == len(rows) and {row.start for row in results} == {"own start"}
    leaked_items = {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in results
        if row.contaminated
    }
    assert leaked_items == {4: [1, 2, 3], 5: [1], None: [None]}


@pytest.mark.parametrize("item_id", [7, None])
def test_items_sharing_an_id_are_split_across_passes_and_reported_once(spark, item_id):
    items = sorted(random_text(seed, 40) for seed in range(3))
    benchmark_df = create_local_dataframe(
        spark, [(item_id, item) for item in items], ITEMS_SCHEMA
    )
    texts = [
        " ".join(item if item == full_item else item[:150] for item in items)
        for full_item in items
    ]

    results = collect_by_id(
        find_contamination(
            make_documents(spark, [*texts, " ".join(items)]),
            benchmark_df,
            chars_per_pass=1,
        )
    )

    assert [
        len(batch) for batch in decontamination._iter_benchmark_batches(benchmark_df, 1)
    ] == [1, 1, 1]
    assert [
        [text[leak.start : leak.end] for leak in results[n].leaks]
        for n, text in enumerate(texts)
    ] == [[item] for item in items]
    assert [tuple(leak) for leak in results[3].leaks] == [
        (item_id, 1, 0, len(items[0]))
    ]


def test_handles_empty_inputs(spark):
    benchmark_df = create_local_dataframe(
        spark, [(1, random_text(1, 20))], ITEMS_SCHEMA
    )
    assert find_contamination(make_documents(spark, []), benchmark_df).count() == 0
    assert (
        not find_contamination(
            make_documents(spark, [random_text(1, 20)]), benchmark_df.limit(0)
        )
        .first()
        .contaminated
    )


def test_corpus_leaks_include_all_verbatim_matches(spark, sample, corpus):
    items = dict(queries.read_table(spark, sample.folder, "benchmark").collect())
    texts = {
        doc_id: f" {' '.join(reference_words(row.text))} "
        for doc_id, row in corpus.items()
    }
    phrases = {
        item_id: f" {' '.join(reference_words(text))} "
        for item_id, text in items.items()
    }
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, phrase in phrases.items()
        if phrase in text
    }

    results = collect_by_id(queries.benchmark_leaks(spark, sample.folder))

    leaks = {
        (doc_id, leak.item_id) for doc_id, row in results.items() for leak in row.leaks
    }
    assert len(results) == len(corpus) and set() < verbatim <= leaks
    assert all(
        weighted_containment(items[item_id], corpus[doc_id].text) >= 0.8
        for doc_id, item_id in leaks
    )
