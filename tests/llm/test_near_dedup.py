import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlens.llm import near_dedup, probminhash, queries
from roadlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    collect_by_id,
    make_documents,
    replace_words,
    random_text,
    reference_shingles,
    with_clashing_columns,
)


def shingle_weights(text, size=5):
    return {
        hash(shingle): 1 + math.log(count)
        for shingle, count in Counter(reference_shingles(text, size)).items()
    }


def reference_probability_jaccard(x, y):
    union = x.keys() | y.keys()
    pair_counts = Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in union)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in pair_counts.items())
        for (a, b), n in pair_counts.items()
        if a and b
    )


def brute_force_classes(texts):
    weights, class_ids = {
        doc_id: shingle_weights(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left, right in combinations(texts, 2):
        if class_ids[left] == class_ids[right] or weights[left].keys().isdisjoint(
            weights[right].keys()
        ):
            continue
        if reference_probability_jaccard(weights[left], weights[right]) >= 0.8 - 1e-9:
            min_label, max_label = sorted([class_ids[left], class_ids[right]])
            class_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in class_ids.items()
            }
    return class_ids


def collect_class_ids(df):
    return {row.doc_id: row.class_id for row in df.collect()}


@settings(deadline=None)
@given(st.lists(st.text("abc ", max_size=60), min_size=2, max_size=2))
def test_probability_jaccard_matches_reference_and_respects_upper_bound(texts):
    weighted_shingles = probminhash.build_weighted_shingles(pa.array(texts), 1)
    similarity = probminhash.probability_jaccard(
        weighted_shingles[0], weighted_shingles[1]
    )
    assert similarity == pytest.approx(
        reference_probability_jaccard(*(shingle_weights(text, 1) for text in texts))
    )
    assert (
        similarity
        <= probminhash.compute_similarity_upper_bounds(weighted_shingles)[0, 1]
    )


@pytest.mark.parametrize(
    "texts",
    [
        ["a " * 50 + "b c", "a b " + "c " * 9 + "d"],
        [random_text(1, 900), random_text(1, 600)],
    ],
)
def test_signature_collision_rate_approximates_similarity(texts):
    signatures = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(pa.array(texts), 1), 8192
    )
    expected = reference_probability_jaccard(
        *(shingle_weights(text, 1) for text in texts)
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(expected, abs=0.02)


def test_signatures_are_independent_of_batching():
    texts = pa.array(["one", "", random_text(1, 40), random_text(2, 5000)])
    batched = probminhash.compute_signatures(
        probminhash.build_weighted_shingles(texts, 5), 160
    )
    unbatched = [
        probminhash.compute_signatures(
            probminhash.build_weighted_shingles(texts[n : n + 1], 5), 160
        )
        for n in range(4)
    ]
    assert np.array_equal(batched, np.concatenate(unbatched))
    assert SimilarityConfig().miss_probability < 1e-5


def test_clustering_with_large_buckets_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_BLOCK_DOCS", 16)
    rng = random.Random(5)
    base_text = random_text(1, 200)
    boilerplate = random_text(2, 150)
    parts = [random_text(100 + i, 25) for i in range(14)]
    edit_chain = [random_text(3, 200)]
    for step in range(25):
        edit_chain.append(replace_words(edit_chain[-1], 3, step))
    texts = [
        *(replace_words(base_text, i % 8, i) for i in range(120)),
        *(
            f"{boilerplate} {random_text(200 + i, rng.randint(5, 70))}"
            for i in range(100)
        ),
        *(" ".join(part for part in parts if rng.random() < 0.65) for _ in range(150)),
        *edit_chain,
        *(
            replace_words(base_text[: -7 * i] + " so on" * (i % 9), i % 6, 900 + i)
            for i in range(1, 40)
        ),
        *(random_text(500 + i, 50) for i in range(20)),
    ]
    rng.shuffle(texts)
    expected = brute_force_classes(dict(enumerate(texts)))

    assert (
        collect_class_ids(cluster_near_duplicates(make_documents(spark, texts)))
        == expected
    )
    assert 100 < len(set(expected.values())) < 300


def test_prunes_candidates_just_below_threshold_before_pairwise_comparison(
    spark, monkeypatch
):
    compared_ids = set()
    original_tiled = near_dedup._tiled

    def tiled_spy(entries, stars):
        tiles_df = original_tiled(entries, stars)
        compared_ids.update(row.doc_id for row in tiles_df.collect())
        return tiles_df

    def replace_words_at(doc_id, positions):
        return " ".join(
            f"new{doc_id}x{pos}" if pos in positions else word
            for pos, word in enumerate(base_text.split())
        )

    monkeypatch.setattr(near_dedup, "_tiled", tiled_spy)
    base_text = random_text(1, 200)
    above_threshold = [replace_words(base_text, 1, doc_id) for doc_id in range(1, 200)]
    below_threshold = [
        replace_words_at(doc_id, range(5 + doc_id % 30, 155, 30))
        for doc_id in range(200, 300)
    ]

    class_ids = collect_class_ids(
        cluster_near_duplicates(
            make_documents(spark, [base_text, *above_threshold, *below_threshold])
        )
    )

    assert class_ids == {
        doc_id: doc_id if doc_id >= 200 else 0 for doc_id in range(300)
    }
    assert not compared_ids


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        random_text(1, 104),
        random_text(1, 84),
        random_text(2, 104),
        random_text(2, 83),
    ]
    assert collect_class_ids(cluster_near_duplicates(make_documents(spark, texts))) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Hi, you"),
        (5, "hi you!"),
        (6, long_text),
        (7, replace_words(long_text, 50, 1)),
    ]
    rows += [
        (8, "same row"),
        (8, "same row"),
        (9, "one text"),
        (9, "or another"),
        (None, "hi you"),
        (-(2**62), "?!"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))

    results = cluster_near_duplicates(docs_df).collect()
    expected = {
        -(2**62): -(2**62),
        1: 1,
        2: 1,
        3: -(2**62),
        4: 4,
        5: 4,
        6: 6,
        7: 6,
        8: 8,
        9: 9,
    }
    assert sorted((row.doc_id, row.class_id) for row in results) == sorted(
        expected.items()
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id, row.version) for row in deduped_df.collect()) == [
        (doc_id, "own version") for doc_id in sorted(set(expected.values()))
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_corpus_clusters_match_brute_force(spark, sample, corpus):
    results = collect_by_id(queries.near_duplicates(spark, sample.folder))
    expected = brute_force_classes({doc_id: row.text for doc_id, row in corpus.items()})
    assert {doc_id: row.class_id for doc_id, row in results.items()} == expected
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(
        expected.values()
    )
