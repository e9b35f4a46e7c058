"""Cluster near-duplicate documents using ProbMinHash LSH and exact verification.

Two documents that share a band and meet the threshold always end up in the same cluster, regardless of
bucket skew, without enumerating all the pairs in a bucket:

1. Deduplicate documents with identical shingles.
2. Verify each candidate against a single hub, the most central document it shares a bucket with.
   This resolves, in linear time, the copies that are similar to their common source document.
3. In buckets that still have multiple labels, prune documents with too many unique shingles to match even
   the shortest member. This removes, also in linear time, documents that only share boilerplate and
   copies whose edits put them just below the threshold.
4. Compare the rest in tiles of bounded size, each of which returns a spanning forest. The cost of this
   step scales with the number of unresolved documents in a bucket times the bucket size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadlens.llm import probminhash
from roadlens.llm.frames import (
    DOCUMENT_KEY,
    flat_map_texts,
    select_keyed_documents,
    materialize,
    make_text_udf,
    version,
)
from roadlens.llm.vectors import to_list_array, offsets_to_row_ids
from roadlens.operators.components import connected_components
from roadlens.operators.joins import lookup_join
from roadlens.operators.rows import first_per_key

# Lets a similarity equal to the threshold pass despite floating-point error.
_TOLERANCE = 1e-9
# Target bytes of text per block (half a tile). Each document counts as at least 1/400 of a block.
_BLOCK_BYTES = 2**21
_BLOCK_DOCS = 400


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1] and the sizes must be positive"
            )

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the threshold shares no band (about 3e-6 by default)."""
        return (1 - self.threshold**self.rows_per_band) ** self.bands


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` (the minimum id in its connected component) and ``kept`` flag.

    Words are compared in lowercase with punctuation removed. A text shorter than a shingle counts as one shingle,
    and texts with no words (null is treated as empty) match only if identical. Rows without an id are dropped.
    Rows that share an id are treated as one document, represented by the text with the lowest ``version``.
    """
    docs = select_keyed_documents(docs)
    sketches = materialize(
        first_per_key(_build_sketches(docs, config), ["doc_id"], ["version"])
    )
    hash_cols = ["digest", "check"]
    originals = sketches.groupBy(*hash_cols).agg(
        F.min("doc_id").alias("original"), first("buckets").alias("buckets")
    )

    candidates = materialize(_find_candidates(docs, sketches, originals))
    stars = materialize(_build_star_clusters(candidates, config))
    edges = stars.selectExpr("doc_id AS other", "label AS node").filter("node <> other")
    edges = edges.join(stars.selectExpr("label AS other").distinct(), "other", "semi")
    roots = connected_components(
        edges.unionByName(_find_cross_cluster_edges(candidates, stars, config)), []
    )

    members = lookup_join(
        stars.selectExpr("doc_id AS original", "label AS node"), roots, ["node"], "left"
    )
    members = members.select("original", coalesce("root", "node").alias("root"))
    clusters = lookup_join(
        members, members.groupBy("root").agg(F.min("original").alias("least")), ["root"]
    )
    return (
        lookup_join(sketches.drop("buckets"), originals.drop("buckets"), hash_cols)
        .join(clusters, "original", "left")
        .select(*DOCUMENT_KEY, coalesce("least", "original").alias("class_id"))
        .withColumn("kept", col("doc_id") == col("class_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row of ``docs``, the one with the lowest id, per cluster from ``cluster_near_duplicates``."""
    canonical_keys = materialize(
        cluster_near_duplicates(docs, config).filter("kept").select(*DOCUMENT_KEY)
    )
    return _join_document_rows(docs, canonical_keys).select("row.*")


def _join_document_rows(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Join one ``row`` struct from ``docs`` to each ``DOCUMENT_KEY`` in ``doc_keys``, even if ``docs`` has duplicates."""
    rows = docs.select("doc_id", version().alias("version"), struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy(lit(0)))
    return (
        rows.join(doc_keys, list(DOCUMENT_KEY))
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .drop("copy")
    )


def _build_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's 128-bit shingle hash, ``shingles`` count, minimum weight (``lightest``) and LSH ``buckets``."""

    def sketch_batch(texts: pa.Array) -> Iterator[tuple]:
        bags = probminhash.build_weighted_shingles(texts, config.shingle_words)
        keys = probminhash.compute_band_keys(bags, config.bands, config.rows_per_band)
        digests = (probminhash.compute_fingerprints(bags, salt) for salt in (1, 2))
        buckets = to_list_array(keys.ravel(), np.arange(len(bags) + 1) * config.bands)
        min_weights = np.ones(len(bags))
        np.minimum.at(min_weights, offsets_to_row_ids(bags.bounds), bags.weights)
        yield np.arange(len(bags)), np.diff(bags.bounds), min_weights, *digests, buckets

    has_words = col("shingles") > 0
    schema = "shingles BIGINT, lightest DOUBLE, digest BIGINT, check BIGINT, buckets ARRAY<BIGINT>"
    return (
        flat_map_texts(docs, sketch_batch, schema)
        .withColumn("digest", when(has_words, col("digest")).otherwise(col("version")))
        .withColumn("buckets", when(has_words, col("buckets")))
    )


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, originals: DataFrame
) -> DataFrame:
    """Return the originals that share a bucket, with those ``buckets``, their total size (``centrality``) and ``text``."""
    entries = originals.select(
        col("original").alias("doc_id"), explode("buckets").alias("bucket")
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    candidates = materialize(
        lookup_join(entries, shared_buckets, ["bucket"])
        .groupBy("doc_id")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
        .join(sketches.select(*DOCUMENT_KEY, "shingles", "lightest"), "doc_id")
    )
    return _join_document_rows(docs.select("doc_id", "text"), candidates).select(
        "doc_id",
        "buckets",
        "centrality",
        "shingles",
        "lightest",
        "row.text",
        octet_length("row.text").alias("bytes"),
    )


def _build_star_clusters(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each candidate a ``hub`` and a ``label``: the hub's id if the two are similar, otherwise its own id."""
    rank_key = struct(-col("centrality"), "doc_id")
    entries = candidates.select(
        "doc_id", rank_key.alias("standing"), explode("buckets").alias("bucket")
    )
    hubs = (
        lookup_join(
            entries,
            entries.groupBy("bucket").agg(F.min("standing").alias("best")),
            ["bucket"],
        )
        .groupBy("doc_id")
        .agg(F.min("best").doc_id.alias("hub"))
    )

    def compute_hub_similarity(texts: pa.Array, hub_texts: pa.Array) -> list[float]:
        encoded_hubs = hub_texts.dictionary_encode()
        bags = probminhash.build_weighted_shingles(texts, config.shingle_words)
        hub_bags = probminhash.build_weighted_shingles(
            encoded_hubs.dictionary, config.shingle_words
        )
        pairs = enumerate(encoded_hubs.indices.to_pylist())
        return [
            probminhash.probability_jaccard(bags[text_idx], hub_bags[hub_idx])
            for text_idx, hub_idx in pairs
        ]

    is_similar = (
        make_text_udf(compute_hub_similarity, "DOUBLE")("text", "hub_text")
        >= config.threshold - _TOLERANCE
    )
    return (
        hubs.join(candidates.select("doc_id", "text"), "doc_id")
        .join(candidates.selectExpr("doc_id AS hub", "text AS hub_text"), "hub")
        .select(
            "doc_id",
            "hub",
            when(is_similar, col("hub")).otherwise(col("doc_id")).alias("label"),
        )
    )


def _find_cross_cluster_edges(
    candidates: DataFrame, stars: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect any two labels with a similar document pair in a shared bucket."""
    entries = candidates.join(stars, "doc_id").select(
        *stars.columns, explode("buckets").alias("bucket")
    )
    mixed_buckets = (
        entries.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("divided"))
        .filter("divided")
    )
    entries = materialize(lookup_join(entries, mixed_buckets, ["bucket"], "semi"))
    unresolved = candidates.join(entries.select("doc_id").distinct(), "doc_id")
    matchable = materialize(
        _prune_candidates(
            entries, _compute_shared_shingle_stats(unresolved, config), config
        )
    )
    tiled = _tiled(matchable, stars).join(candidates.select("doc_id", "text"), "doc_id")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, config)

    return tiled.groupBy("low", "high").applyInArrow(
        find_tile_edges, "node BIGINT, other BIGINT"
    )


def _compute_shared_shingle_stats(
    docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each document's sizes, plus the count (``shared``) and ``shared_weight`` of shingles it shares with others."""

    def count_shingles(texts: pa.Array) -> Iterator[tuple]:
        bags = probminhash.build_weighted_shingles(texts, config.shingle_words)
        distinct, first_idx, counts = np.unique(
            bags.shingles, return_index=True, return_counts=True
        )
        yield offsets_to_row_ids(bags.bounds)[first_idx], distinct.view(
            np.int64
        ), bags.weights[first_idx], counts

    unique_stats = (
        flat_map_texts(
            docs.select("doc_id", "text"),
            count_shingles,
            "shingle BIGINT, weight DOUBLE, copies BIGINT",
        )
        .groupBy("shingle")
        .agg(
            F.sum("copies").alias("copies"),
            F.max("doc_id").alias("doc_id"),
            F.max("weight").alias("weight"),
        )
        .filter("copies = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"), F.sum("weight").alias("own_weight"))
    )
    shared_exprs = (
        "shingles - coalesce(own, 0) AS shared",
        "1 - coalesce(own_weight, 0) AS shared_weight",
    )
    return docs.join(unique_stats, "doc_id", "left").selectExpr(
        "doc_id", "bytes", "shingles", "lightest", *shared_exprs
    )


def _prune_candidates(
    entries: DataFrame, shingle_stats: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep only the entries whose document could meet the threshold with some member of the same bucket.

    If two documents have total weights a and b on their common shingles, their similarity is at most
    1 / (1/a + 1/b - 1). Here a is bounded by the document's shared weight, and b by subtracting the weight
    of the shingles the other document has in excess of this one's shared count.
    """
    min_similarity = config.threshold - 2 * _TOLERANCE
    entries = entries.join(
        materialize(shingle_stats.filter(col("shared_weight") >= min_similarity)),
        "doc_id",
    )
    bucket_mins = entries.groupBy("bucket").agg(
        F.min("shingles").alias("fewest"), F.min("lightest").alias("unit")
    )
    a = col("shared_weight")
    b = expr("1 - greatest(fewest - shared, 0) * unit")
    return (
        lookup_join(entries, bucket_mins, ["bucket"])
        .filter(a * b >= min_similarity * (a + b - a * b))
        .select("doc_id", "hub", "label", "bytes", "bucket")
    )


def _tiled(entries: DataFrame, stars: DataFrame) -> DataFrame:
    """Assign each document to the tiles (``low``, ``high``) needed to compare it with the other labels in its buckets.

    A tile is a pair of blocks. Documents with the same hub are co-located in blocks so that one tile covers
    many buckets. Documents with a bucket's majority label are replicated only to tiles with its minority labels.
    """
    doc_groups = (
        entries.select("doc_id", "hub", "label", "bytes")
        .distinct()
        .join(stars.selectExpr("doc_id AS hub", "hub AS centre"), "hub")
        .select(
            "doc_id",
            "bytes",
            xxhash64("centre", col("label") == col("centre")).alias("home"),
        )
    )
    block_fraction = greatest(col("bytes") / _BLOCK_BYTES, lit(1 / _BLOCK_DOCS))
    block_counts = lookup_join(
        doc_groups,
        doc_groups.groupBy("home").agg(ceil(F.sum(block_fraction)).alias("blocks")),
        ["home"],
    )
    block_id = xxhash64("home", pmod(xxhash64("doc_id"), "blocks")).alias("block")
    majority_label = F.max(struct("count", "label")).label.alias("majority")
    assignments = materialize(
        lookup_join(
            entries,
            entries.groupBy("bucket", "label")
            .count()
            .groupBy("bucket")
            .agg(majority_label),
            ["bucket"],
        )
        .join(block_counts.select("doc_id", block_id), "doc_id")
        .withColumn("in_majority", col("label") == col("majority"))
        .select("doc_id", "label", "block", "bucket", "in_majority")
    )

    blocks_by_side = assignments.selectExpr(
        "bucket", "in_majority AS side", "block AS other"
    ).distinct()
    sides_to_compare = explode(array_distinct(array(lit(False), ~col("in_majority"))))
    return (
        lookup_join(
            assignments.withColumn("side", sides_to_compare),
            blocks_by_side,
            ["bucket", "side"],
        )
        .select(
            "doc_id",
            "label",
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
        )
        .distinct()
    )


def _find_spanning_edges(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a tile's spanning edges, verifying only pairs that pass the upper bound and are not yet connected."""
    bags = probminhash.build_weighted_shingles(
        tile["text"].combine_chunks(), config.shingle_words
    )
    is_candidate = probminhash.compute_similarity_upper_bounds(bags) >= config.threshold
    labels = tile["label"].to_numpy().astype(np.int64)
    for i in range(len(bags)):
        for j in np.flatnonzero(is_candidate[i, :i] & (labels[:i] != labels[i])):
            if labels[i] == labels[j]:
                continue
            if (
                probminhash.probability_jaccard(bags[i], bags[j])
                >= config.threshold - _TOLERANCE
            ):
                low, high = sorted(labels[[i, j]])
                labels[labels == high] = low
    edges = np.unique(np.column_stack([tile["label"].to_numpy(), labels]), axis=0)
    return pa.table({"node": edges[:, 0], "other": edges[:, 1]})
