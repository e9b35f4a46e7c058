"""Detect benchmark contamination using sliding-window SimHash, verified by exact weighted shingle overlap.

Documents are fingerprinted with a stride of four words, at each window size the benchmark items require.
Items are fingerprinted at all four alignments, so a verbatim copy always has a window at Hamming distance 0,
leaving the search radius for edited copies. Short windows at every offset in an item also detect excerpts.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, get, lit, when

from roadlens.llm import simhash
from roadlens.llm.frames import materialize, make_text_udf, valid_text
from roadlens.llm.vectors import sizes_to_offsets, offsets_to_row_ids, concat_ranges
from roadlens.llm.words import split_words

_LEAKS_TYPE = "ARRAY<STRUCT<item_id: BIGINT, similarity: DOUBLE, start: INT, end: INT>>"
# Fingerprints use bigrams, which are less dominated by frequent words than unigrams are.
_SHINGLE_WORDS = 2
_STRIDE = 4
# Minimum number of characters counted per item when sizing a batch.
_ITEM_CHARS = 200


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document span to a benchmark item, including the Hamming search radius.

    A span matches if its similarity reaches ``threshold`` or it quotes ``excerpt_words`` consecutive words of the item.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    excerpt_words: int | None = 13

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words >= _SHINGLE_WORDS
            and 0 <= self.radius < 16
        ):
            raise ValueError(
                "Need a threshold in (0, 1], shingles of two words or more and a radius from 0 to 15"
            )
        if self.excerpt_words is not None and self.excerpt_words < self.shingle_words:
            raise ValueError("An excerpt cannot be shorter than a shingle")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    chars_per_pass: int = 2_000_000,
) -> DataFrame:
    """Add ``leaks``, one entry per matched item of ``benchmark_df`` (``item_id``, ``text``), and ``contaminated``.

    Each leak has the ``similarity`` and the span, in code points, of the item's best match. Similarity is the
    fraction of the item's shingle weight found in the span. Shingles are weighted by byte length times count,
    so sequences of short, common words contribute least. Case and punctuation are ignored.

    Documents are never shuffled. Items are broadcast in batches of about ``chars_per_pass`` characters, with one pass
    over the documents per batch. Null or empty texts are never flagged, items shorter than a shingle are
    ignored, and items with the same id (including null) count as one. Each row is evaluated independently.
    """
    result_df = docs_df.withColumn("leaks", array().cast(_LEAKS_TYPE))
    for batch_idx, items in enumerate(
        _iter_benchmark_batches(benchmark_df, chars_per_pass)
    ):
        batch_leaks = _detect_leaks(docs_df.sparkSession, items, config)
        result_df = (materialize(result_df) if batch_idx else result_df).withColumn(
            "leaks", concat("leaks", batch_leaks)
        )
        result_df = result_df.withColumn("leaks", _deduplicate_leaks(col("leaks")))
    return result_df.withColumn("contaminated", F.size("leaks") > 0)


def _iter_benchmark_batches(
    benchmark_df: DataFrame, chars_per_pass: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield batches in id order, fetching one partition at a time. A batch may overshoot by less than one item."""
    items_df = (
        benchmark_df.select("item_id", valid_text().alias("text"))
        .distinct()
        .orderBy("item_id", "text")
    )
    batch, batch_chars = [], 0
    for item_id, text in items_df.toLocalIterator():
        if batch and batch_chars >= chars_per_pass:
            yield batch
            batch, batch_chars = [], 0
        batch.append((item_id, text))
        batch_chars += max(len(text), _ITEM_CHARS)
    if batch:
        yield batch


def _deduplicate_leaks(leaks: Column) -> Column:
    """Keep the most similar leak per item id, or the first on a tie. Duplicates from two batches are adjacent."""

    def is_best_match(leak: Column, index: Column) -> Column:
        prev_similarity, next_similarity = (
            coalesce(
                when(neighbour.item_id.eqNullSafe(leak.item_id), neighbour.similarity),
                lit(-1.0),
            )
            for neighbour in (get(leaks, index - 1), get(leaks, index + 1))
        )
        return (leak.similarity > prev_similarity) & (
            leak.similarity >= next_similarity
        )

    return F.filter(leaks, is_best_match)


def _detect_leaks(
    spark: SparkSession, items: list[tuple[int | None, str]], config: MatchConfig
) -> Column:
    items_broadcast = spark.sparkContext.broadcast({"items": items})

    def scan(texts: pa.Array) -> list[list[tuple]]:
        # Python workers cache broadcast values across tasks, so each worker builds the index only once.
        if "index" not in items_broadcast.value:
            items_broadcast.value["index"] = BenchmarkIndex(
                items_broadcast.value["items"], config
            )
        return items_broadcast.value["index"].scan(texts)

    return make_text_udf(scan, _LEAKS_TYPE)("text")


def choose_window_shape(num_features: int) -> tuple[int, int]:
    """Return the stride and largest size such that any span of ``num_features`` features contains a full window.

    Sizes are rounded down to three significant bits, so a small set of sizes covers items of all lengths.
    """
    stride = _STRIDE if num_features >= 3 * _STRIDE - 1 else 1
    num_strides = min(num_features - stride + 1, simhash.MAX_WINDOW) // stride
    dropped_bits = max(0, num_strides.bit_length() - 3)
    return stride, (num_strides >> dropped_bits << dropped_bits) * stride


class BenchmarkIndex:
    """Index of a batch of benchmark items: fingerprints grouped by window shape, plus weighted shingles."""

    def __init__(self, items: list[tuple[int | None, str]], config: MatchConfig):
        self._ids = [item_id for item_id, _ in items]
        self._matching = config
        words = split_words(pa.array([text for _, text in items], pa.string()))
        self._lengths = words.counts
        self._first_words = words.bounds
        self._bytes_before = sizes_to_offsets(words.ends - words.starts)
        self._shingles, self._shingle_bounds = words.shingles(config.shingle_words)

        features, bounds = words.shingles(_SHINGLE_WORDS)
        windows = defaultdict(list)
        for item_idx in np.flatnonzero(self._lengths >= config.shingle_words).tolist():
            num_features = int(bounds[item_idx + 1] - bounds[item_idx])
            stride, size = choose_window_shape(num_features)
            # Items longer than the maximum window size are covered by multiple windows.
            max_start = num_features - size - stride + 1
            for start in range(max_start % size // 2, max_start + 1, size):
                windows[stride, size, config.radius] += [
                    (item_idx, start + shift) for shift in range(stride)
                ]
            if config.excerpt_words and self._lengths[item_idx] > config.excerpt_words:
                stride, size = choose_window_shape(
                    config.excerpt_words - _SHINGLE_WORDS + 1
                )
                windows[stride, size, 0] += [
                    (item_idx, start) for start in range(num_features - size + 1)
                ]

        bit_counts = simhash.compute_cumulative_bit_counts(features)
        self._by_stride = defaultdict(list)
        for (stride, size, radius), entries in windows.items():
            item_idx, offsets = np.array(entries).T
            fingerprints = simhash.compute_fingerprints(
                bit_counts[bounds[item_idx] + offsets],
                bit_counts[bounds[item_idx] + offsets + size],
                size,
            )
            self._by_stride[stride].append(
                (size, simhash.HammingIndex(fingerprints, radius), item_idx, offsets)
            )

    def candidates(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (text index, item index, implied start word of the item) for all windows within the Hamming radius."""
        bit_counts = simhash.compute_cumulative_bit_counts(features)
        candidates = set()
        for stride, shapes in self._by_stride.items():
            positions_per_text = np.diff(bounds) // stride + 1
            text_idx = offsets_to_row_ids(sizes_to_offsets(positions_per_text))
            positions = concat_ranges(0, positions_per_text, stride)
            strided_counts = bit_counts.take(bounds[text_idx] + positions, axis=0)
            for size, hamming_index, item_idx, offsets in shapes:
                num_strides = size // stride
                for window_idx, entry_idx in hamming_index.search(
                    simhash.compute_fingerprints(
                        strided_counts[:-num_strides],
                        strided_counts[num_strides:],
                        size,
                    )
                ):
                    matches = np.column_stack(
                        [
                            text_idx[window_idx],
                            item_idx[entry_idx],
                            positions[window_idx] - offsets[entry_idx],
                        ]
                    )
                    candidates.update(
                        map(
                            tuple,
                            matches[
                                text_idx[window_idx]
                                == text_idx[window_idx + num_strides]
                            ].tolist(),
                        )
                    )
        return candidates

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        words = split_words(texts)
        best_matches, shingle_cache = {}, {}
        for text_idx, item_idx, start_word in sorted(
            self.candidates(*words.shingles(_SHINGLE_WORDS))
        ):
            best_similarity = best_matches.get((text_idx, self._ids[item_idx]), (0,))[0]
            if best_similarity == 1:
                continue
            if text_idx not in shingle_cache:
                shingle_cache[text_idx] = split_words(
                    texts[text_idx : text_idx + 1]
                ).shingles(self._matching.shingle_words)[0]
            match = self._verify(item_idx, shingle_cache[text_idx], start_word)
            if match and match[0] > best_similarity:
                best_matches[text_idx, self._ids[item_idx]] = match

        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_id), (
            similarity,
            first_word,
            last_word,
        ) in best_matches.items():
            byte_span = np.array(
                [
                    words.starts[words.bounds[text_idx] + first_word],
                    words.ends[words.bounds[text_idx] + last_word],
                ]
            )
            leaks[text_idx].append(
                (
                    item_id,
                    similarity,
                    *words.characters(
                        np.array([text_idx, text_idx]), byte_span
                    ).tolist(),
                )
            )
        return leaks

    def _verify(
        self, item_idx: int, doc_shingles: np.ndarray, start_word: int
    ) -> tuple[float, int, int] | None:
        """Verify a candidate at ``start_word``. Return its similarity and first and last matching word index, or None.

        The span is padded by an eighth of the item's length on each side to allow for inserted or deleted words.
        """
        shingle_size = self._matching.shingle_words
        item_shingles = self._shingles[
            self._shingle_bounds[item_idx] : self._shingle_bounds[item_idx + 1]
        ]
        unique_shingles, first_positions, item_counts = np.unique(
            item_shingles, return_index=True, return_counts=True
        )
        word_idx = self._first_words[item_idx] + first_positions
        weights = (
            self._bytes_before[word_idx + shingle_size] - self._bytes_before[word_idx]
        )

        padding = int(self._lengths[item_idx]) // 8
        span_start = max(0, start_word - padding)
        span_shingles = doc_shingles[
            span_start : max(0, start_word + len(item_shingles) + padding)
        ]
        lookup_idx = np.searchsorted(unique_shingles, span_shingles) % len(
            unique_shingles
        )
        match_positions = np.flatnonzero(unique_shingles[lookup_idx] == span_shingles)
        matched_counts = np.minimum(
            item_counts,
            np.bincount(lookup_idx[match_positions], minlength=len(unique_shingles)),
        )
        similarity = float(matched_counts @ weights / (item_counts @ weights))
        if similarity < self._matching.threshold and not self._quotes(
            item_shingles[max(0, -start_word) :], doc_shingles[max(0, start_word) :]
        ):
            return None
        return (
            similarity,
            span_start + match_positions[0],
            span_start + match_positions[-1] + shingle_size - 1,
        )

    def _quotes(self, item_shingles: np.ndarray, doc_shingles: np.ndarray) -> bool:
        """Check whether two aligned shingle sequences match for at least ``excerpt_words`` consecutive words."""
        if self._matching.excerpt_words is None:
            return False
        match_mask = (
            item_shingles[: len(doc_shingles)] == doc_shingles[: len(item_shingles)]
        )
        return (
            bytes([True])
            * (self._matching.excerpt_words - self._matching.shingle_words + 1)
            in match_mask.tobytes()
        )
