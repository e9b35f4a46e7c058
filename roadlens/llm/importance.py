"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's weight is
its likelihood ratio under the two models. Taking the top k by log weight plus Gumbel noise samples without
replacement in proportion to those weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from roadlens.llm.frames import (
    materialize,
    make_text_udf,
    iter_text_slices,
    valid_text,
    version,
)
from roadlens.llm.vectors import GOLDEN_RATIO_64, mix64, offsets_to_row_ids
from roadlens.llm.words import split_words
from roadlens.operators.ranks import with_row_number

BUCKETS = 2**16
# Smooth the target model with this many pseudocounts per bucket on average, following the raw distribution,
# so that sparse buckets favour neither model.
_PRIOR_PER_BUCKET = 4


def importance_resample(
    docs_df: DataFrame,
    target_df: DataFrame,
    k: int,
    num_buckets: int = BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``sample_key``, ``rank`` and ``selected`` (rank <= k) per ``docs_df`` row.

    The raw model is fitted on all of ``docs_df`` and the target model on all of ``target_df``. Null or empty texts
    have log weight 0. If the target is empty, all log weights are 0 and the sample is uniform. The noise is a
    hash of the seed, id and text, so it is deterministic across retries. Duplicate rows get consecutive ranks.
    """
    log_ratios = compute_log_ratios(
        count_ngrams(target_df, num_buckets), count_ngrams(docs_df, num_buckets)
    )
    log_ratios_broadcast = docs_df.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> np.ndarray:
        text_idx, bucket_idx = hash_ngrams(texts, num_buckets)
        return np.bincount(text_idx, log_ratios_broadcast.value[bucket_idx], len(texts))

    log_weight = make_text_udf(compute_log_weights, "DOUBLE")("text")
    weighted_df = materialize(
        docs_df.select(
            "doc_id", version().alias("version"), log_weight.alias("log_weight")
        )
    )
    return gumbel_top_k(weighted_df, ["doc_id", "version"], k, seed).drop("version")


def gumbel_top_k(
    weighted_df: DataFrame, key_cols: list[str], k: int, seed: int = 0
) -> DataFrame:
    """Rank all rows by ``log_weight`` plus Gumbel noise, without moving them or the top ``k`` to a single partition."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *key_cols), 12) + 0.5) / 2**52
    keyed_df = weighted_df.withColumn(
        "sample_key", col("log_weight") - log(-log(uniform))
    )
    ranked_df = with_row_number(
        keyed_df.withColumn("descending", -col("sample_key")),
        ["descending", *key_cols],
        "rank",
    )
    return ranked_df.drop("descending").withColumn("selected", col("rank") <= k)


def hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram. Runs of punctuation count as words."""
    words = split_words(texts, symbols=True)
    text_idx = offsets_to_row_ids(words.bounds)
    is_same_text = text_idx[1:] == text_idx[:-1]
    ngram_hashes = np.concatenate(
        [
            words.hashes,
            mix64(words.hashes[:-1] * GOLDEN_RATIO_64 + words.hashes[1:])[is_same_text],
        ]
    )
    return np.concatenate([text_idx, text_idx[1:][is_same_text]]), (
        (ngram_hashes >> 32) * num_buckets >> 32
    ).view(np.int64)


def count_ngrams(docs_df: DataFrame, num_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task pre-aggregates to one count per bucket."""

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                bucket_counts += np.bincount(
                    hash_ngrams(batch["text"][row_slice], num_buckets)[1],
                    minlength=num_buckets,
                )
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(bucket_counts),
                "ngrams": bucket_counts[bucket_counts > 0],
            }
        )

    partial_counts_df = docs_df.select(valid_text().alias("text")).mapInArrow(
        count_partition_ngrams, "bucket BIGINT, ngrams BIGINT"
    )
    total_counts = (
        partial_counts_df.groupBy("bucket")
        .agg(F.sum("ngrams").alias("ngrams"))
        .toArrow()
    )
    return np.bincount(
        total_counts["bucket"].to_numpy(),
        total_counts["ngrams"].to_numpy(),
        num_buckets,
    )


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_target_counts = (
        target_counts + _PRIOR_PER_BUCKET * len(raw_probs) * raw_probs
    )
    return np.log(smoothed_target_counts / smoothed_target_counts.sum() / raw_probs)
