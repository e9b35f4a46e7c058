import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, log

from roadlens.llm import queries
from roadlens.llm.importance import gumbel_top_k, importance_resample
from tests.llm.support import (
    collect_by_id,
    make_documents,
    random_text,
    with_clashing_columns,
)


def ngrams(text):
    words = text.lower().replace("!!", " !! ").split()
    return [*words, *zip(words, words[1:])]


def test_weights_match_target_to_raw_likelihood_ratio(spark):
    texts = ["the cat sat", "The cat ran far", "buy now!! buy now!!", "the the the"]
    num_buckets = 2**20
    raw_counts, target_counts = (
        Counter(ngram for text in dataset for ngram in ngrams(text))
        for dataset in (texts, texts[:2] * 5000)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + 4 * num_buckets * raw_prob)
            / (target_counts.total() + 4 * num_buckets)
            / raw_prob
        )

    results = collect_by_id(
        importance_resample(
            make_documents(spark, texts),
            make_documents(spark, texts[:2] * 5000),
            2,
            num_buckets,
        )
    )
    assert [results[n].log_weight for n in range(4)] == pytest.approx(
        [sum(map(log_ratio, ngrams(t))) for t in texts]
    )
    assert [results[n].selected for n in range(4)] == [True, True, False, False]


def test_gumbel_top_k_samples_by_weight_regardless_of_partitioning(spark):
    weighted_df = spark.range(60_000).withColumn("log_weight", log(col("id") % 3 + 1))
    selected = collect_by_id(
        gumbel_top_k(weighted_df, ["id"], 3000).filter("selected"), "id"
    )

    assert sorted(row["rank"] for row in selected.values()) == list(range(1, 3001))
    assert np.bincount([row_id % 3 for row_id in selected]) / 3000 == pytest.approx(
        [1 / 6, 2 / 6, 3 / 6], abs=0.03
    )
    assert (
        collect_by_id(
            gumbel_top_k(weighted_df.repartition(5), ["id"], 3000).filter("selected"),
            "id",
        )
        == selected
    )


def test_ranks_all_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, random_text(1, 200_000)),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    results = importance_resample(docs_df, docs_df.filter("doc_id = 3"), 99).collect()

    assert sorted(row["rank"] for row in results) == [1, 2, 3, 4, 5, 6]
    assert all(row.selected for row in results)
    assert [row.log_weight for row in results if row.doc_id in (1, 2)] == [0, 0]
    assert np.ptp([row["rank"] for row in results if row.doc_id == 3]) == 1


def test_handles_empty_inputs(spark):
    docs_df = make_documents(spark, ["a b", "c"])
    empty_df = make_documents(spark, [])
    assert importance_resample(empty_df, docs_df, 1).count() == 0
    results = importance_resample(docs_df, empty_df, 1).collect()
    assert [row.log_weight for row in results] == pytest.approx([0, 0])
    assert sum(row.selected for row in results) == 1


def test_selection_prefers_held_out_high_quality_documents(
    spark, sample, corpus, corpus_labels
):
    high_quality_ids = [
        doc_id for doc_id, label in corpus_labels.items() if label.quality
    ]
    docs_df = queries.read_table(spark, sample.folder, "documents")
    results = collect_by_id(
        importance_resample(
            docs_df, docs_df.filter(col("doc_id").isin(high_quality_ids[::2])), 850
        )
    )

    assert (
        np.mean([results[doc_id].selected for doc_id in high_quality_ids[1::2]]) > 0.9
    )
    assert (
        np.mean(
            [
                results[doc_id].selected
                for doc_id in corpus_labels.keys() - high_quality_ids
            ]
        )
        < 0.3
    )
    selected_df = queries.importance_selection(spark, sample.folder).filter("selected")
    assert selected_df.count() == round(
        len(corpus) * len(high_quality_ids) / len(corpus_labels)
    )
