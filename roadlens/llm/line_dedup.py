"""Remove lines that duplicate an earlier line in the corpus, exactly or within a small edit distance.

Near duplicates are found with a deletion-neighbourhood join (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007): two lines are within k edits if and only if deleting characters at k shared positions
makes them equal. A line of n characters has about (2n)^k / k! such variants, so two lossless steps run first:
exact copies are deduplicated, and lines that provably have no near duplicate are filtered out.
"""

from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    floor,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from roadlens.llm.frames import (
    DOCUMENT_KEY,
    flat_map_texts,
    select_keyed_documents,
    materialize,
    make_text_udf,
    with_findings,
)
from roadlens.llm.vectors import (
    GOLDEN_RATIO_64,
    RollingHash,
    sizes_to_offsets,
    iter_chunks,
    mix64,
    concat_ranges,
)
from roadlens.operators.joins import lookup_join

_LINE_KEY = (*DOCUMENT_KEY, "line_no")
_VARIANTS_PER_BATCH = 2**17


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their 0-based line numbers in ``removed_lines``.

    Duplicates are identified by ``find_duplicate_lines``. No rows are dropped: null text stays null, and text
    with all its lines removed becomes empty. Rows without an id are excluded from deduplication. Rows with
    the same id and text are treated as one document and get the same result.
    """
    line_numbers = sort_array(collect_list("line_no")).alias("removed_lines")
    removals = materialize(
        find_duplicate_lines(docs, max_edits).groupBy(*DOCUMENT_KEY).agg(line_numbers)
    )
    annotated = with_findings(docs, removals, "removed_lines")
    return annotated.withColumn(
        "text", _remove_lines(col("text"), col("removed_lines"))
    )


def find_duplicate_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return one row per line within Levenshtein distance ``max_edits`` of an earlier line, referenced by ``earlier``.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then ``line_no``. The earlier line may itself be a
    duplicate. Whitespace-only lines are never treated as duplicates.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    docs = select_keyed_documents(docs)
    line = col("line")
    line_key = struct(*_LINE_KEY)
    hash_cols = ["digest", "check"]
    lines = materialize(
        docs.select(
            *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(line.rlike(r"\S"))
        .withColumns(
            {"length": F.length(line), "digest": xxhash64(line), "check": F.hash(line)}
        )
        .select(
            *_LINE_KEY,
            *hash_cols,
            array(*_iter_segment_keys(line, col("length"), max_edits)).alias("segments")
        )
    )
    distinct = materialize(
        lines.groupBy(*hash_cols).agg(
            F.min(line_key).alias("earlier"),
            count("*").alias("copies"),
            first("segments").alias("segments"),
        )
    )
    duplicated = distinct.filter("copies > 1").select(*hash_cols, "earlier")
    exact_duplicates = (
        lookup_join(lines, duplicated, hash_cols)
        .filter(line_key != col("earlier"))
        .select(*_LINE_KEY, "earlier")
    )
    return exact_duplicates.unionByName(
        _find_near_duplicate_lines(
            materialize(_get_line_texts(docs, _find_candidate_lines(distinct))),
            max_edits,
        )
    )


def iter_deletion_variants(
    lines: pa.Array, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (line index, variant key) for all deletion variants of the lines.

    A variant marks ``max_edits`` positions and deletes at most one character at each. Its key hashes the
    remaining characters together with those positions. Lines that share a key are therefore all within
    ``max_edits`` of each other, so each only needs to be compared with the earliest.
    """
    texts = lines.to_pylist()
    offsets = sizes_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    hashes = RollingHash(mix64(code_points + GOLDEN_RATIO_64))

    def expand_variants(
        line_ids: np.ndarray, cursors: np.ndarray, keys: np.ndarray, edits_left: int
    ) -> Iterator[tuple]:
        if not edits_left:
            yield line_ids, mix64(
                keys + hashes.spans(cursors, offsets[line_ids + 1])
            ).view(np.int64)
            return
        # Even choices mark the gap before a character; odd choices delete the character.
        choice_counts = 2 * (offsets[line_ids + 1] - cursors) + 1
        for chunk in iter_chunks(choice_counts, _VARIANTS_PER_BATCH):
            choices = concat_ranges(0, choice_counts[chunk])
            chunk_line_ids, starts, prefix_keys = (
                np.repeat(values[chunk], choice_counts[chunk])
                for values in (line_ids, cursors, keys)
            )
            next_keys = (
                mix64(prefix_keys + hashes.spans(starts, starts + choices // 2))
                + GOLDEN_RATIO_64
            )
            yield from expand_variants(
                chunk_line_ids, starts + (choices + 1) // 2, next_keys, edits_left - 1
            )

    return expand_variants(
        np.arange(len(texts)), offsets[:-1], np.zeros(len(texts), np.uint64), max_edits
    )


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, in time linear in the string length."""
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    skips = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in skips
    )


def _iter_segment_keys(
    line: Column, length: Column, max_edits: int
) -> Iterator[Column]:
    """Yield blocking keys such that any two lines within ``max_edits`` share one (Li et al., "Pass-Join", 2011).

    If the longer line is split into ``max_edits + 1`` segments, at least one appears unchanged in the other
    line at nearly the same position. Each line is keyed as the shorter of the pair for every length it could match.
    """
    for length_diff in range(max_edits + 1):
        other_length = (length + length_diff).cast("bigint")
        for segment in range(max_edits + 1):
            start, end = (
                floor(other_length * edge / (max_edits + 1)).cast("int")
                for edge in (segment, segment + 1)
            )
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, -length_diff - segments_after),
                min(segment, segments_after - length_diff) + 1,
            ):
                yield xxhash64(
                    other_length,
                    lit(segment),
                    substring(line, start + shift + 1, end - start),
                )


def _find_candidate_lines(distinct_lines: DataFrame) -> DataFrame:
    """Return the keys of the distinct lines that share a segment and so may have a near duplicate."""
    segments = distinct_lines.select(
        "earlier.*", explode(array_distinct("segments")).alias("segment")
    )
    shared_segments = segments.groupBy("segment").count().filter("count > 1")
    return lookup_join(segments, shared_segments, ["segment"], "semi")


def _get_line_texts(docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    requested = materialize(
        line_keys.groupBy(*DOCUMENT_KEY).agg(collect_set("line_no").alias("numbers"))
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("text")
            ),
        )

    line_texts = docs.join(requested, list(DOCUMENT_KEY)).select(
        *DOCUMENT_KEY, inline(_apply_to_lines(col("text"), select_lines))
    )
    return line_texts.distinct()


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Match distinct lines on their deletion variants and verify each against the earliest line per variant.

    Lines that share a variant differ in at most ``max_edits`` characters, so the alphabet size bounds the
    size of each window partition.
    """
    line_key = struct(*_LINE_KEY)
    # The input has few files and each line explodes into hundreds of rows, so repartition first to use all cores.
    repartitioned = lines.repartition(
        lines.sparkSession.sparkContext.defaultParallelism, *_LINE_KEY
    )
    candidates = (
        flat_map_texts(
            repartitioned,
            lambda texts: iter_deletion_variants(texts, max_edits),
            "variant BIGINT",
        )
        .withColumn("earlier", F.min(line_key).over(Window.partitionBy("variant")))
        .filter(col("earlier") < line_key)
        .select(*_LINE_KEY, "earlier")
        .distinct()
    )

    def verify_pairs(texts: pa.Array, earlier_texts: pa.Array) -> list[bool]:
        return [
            is_within_edit_distance(left, right, max_edits)
            for left, right in zip(texts.to_pylist(), earlier_texts.to_pylist())
        ]

    return (
        candidates.join(lines, list(_LINE_KEY))
        .join(
            lines.select(line_key.alias("earlier"), col("text").alias("earlier_text")),
            "earlier",
        )
        .filter(make_text_udf(verify_pairs, "BOOLEAN")("text", "earlier_text"))
        .groupBy(*_LINE_KEY)
        .agg(F.min("earlier").alias("earlier"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    return when(
        size(line_numbers) > 0, _apply_to_lines(text, join_remaining_lines)
    ).otherwise(text)


def _apply_to_lines(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines, binding it to a lambda variable so the text is split only once."""
    return transform(array(split(text, "\n")), func)[0]
