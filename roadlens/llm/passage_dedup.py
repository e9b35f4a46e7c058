"""Passage-level deduplication of a corpus by hashing normalised lines or paragraphs.

A passage pasted into the middle of a line changes that line's digest. So besides whole lines or paragraphs,
content-defined word n-grams (anchors) are hashed as units too (winnowing, Schleimer et al., 2003). Any two
copies of a long enough passage then share a unit, regardless of alignment. Every sliding window of words
is hashed only near the edges of the matched spans, to find the exact passage boundaries.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
)

from roadlens.llm.frames import (
    DOCUMENT_KEY,
    flat_map_texts,
    select_keyed_documents,
    materialize,
    iter_text_slices,
    valid_text,
    with_findings,
)
from roadlens.llm.vectors import (
    RollingHash,
    sizes_to_offsets,
    to_list_array,
    mix64,
    offsets_to_row_ids,
    concat_ranges,
)
from roadlens.llm.words import TokenizedTexts, split_words
from roadlens.operators.joins import lookup_join, semi_join

# Minimum number of line breaks between two words that starts a new unit.
_LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}
# `before` and `after` are how many characters the passages represented by a unit extend on either side of it.
_UNIT_SCHEMA = (
    "digest BIGINT, start INT, end INT, before INT, after INT, is_first BOOLEAN"
)


def dedup_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 40,
    passage_words: int | None = 50,
    rank: str | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_spans`` from ``text`` and list them, sorted, in ``removed_spans``.

    Also adds ``removed_chars``. All rows are preserved, and a null text stays null. Rows without an id are
    not deduplicated. Rows with the same id and text count as one document and get the same result.
    """
    sorted_spans = sort_array(collect_list(struct("start", "end", "source_id"))).alias(
        "removed_spans"
    )
    removals = materialize(
        find_duplicate_spans(docs, unit, min_words, passage_words, rank)
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_spans)
    )
    spans = col("removed_spans")
    affected_text = when(F.size(spans) > 0, make_valid_utf8("text"))
    return with_findings(docs, removals, "removed_spans").withColumns(
        {
            "text": coalesce(
                arrow_udf(_remove_spans, "STRING")(affected_text, spans), "text"
            ),
            "removed_chars": aggregate(
                spans, lit(0), lambda total, span: total + span.end - span.start
            ),
        }
    )


def find_duplicate_spans(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 40,
    passage_words: int | None = 50,
    rank: str | None = None,
) -> DataFrame:
    """Return disjoint spans of duplicate units, with ``start`` and ``end`` in code points of the original text.

    A unit is a ``"line"`` or ``"paragraph"`` of at least ``min_words``, compared by its lowercased words
    only. Unless ``passage_words`` is None, every duplicate passage of that many words is found too,
    from its first word to its last. A shorter one may be found if it has at least ``min_words``.

    The retained occurrence is the first one in the first document, ordered by the ``rank`` column (nulls
    last) and then by id; rows that tie on both each retain it. ``source_id`` identifies such a document.
    """
    if (
        unit not in _LINE_BREAKS_BY_UNIT
        or min_words < 1
        or (passage_words is not None and passage_words < min_words)
    ):
        raise ValueError(
            f"Need a unit of {list(_LINE_BREAKS_BY_UNIT)} and 1 <= min_words <= passage_words"
        )

    def extract_batch_units(texts: pa.Array) -> Iterator[tuple]:
        yield _extract_units(
            split_words(texts), _LINE_BREAKS_BY_UNIT[unit], min_words, passage_words
        )

    keyed_docs = (
        select_keyed_documents(docs, col(rank).alias("rank"))
        if rank
        else select_keyed_documents(docs)
    )
    sort_key = (
        struct(isnull("rank").alias("unranked"), "rank", "doc_id")
        if rank
        else col("doc_id")
    )

    def find_duplicate_units(units: DataFrame) -> DataFrame:
        earliest = units.groupBy("digest").agg(
            F.min(sort_key).alias("earliest"), count("*").alias("copies")
        )
        return (
            lookup_join(units, earliest.filter("copies > 1"), ["digest"])
            .filter((sort_key > col("earliest")) | ~col("is_first"))
            .withColumn("source_id", col("earliest.doc_id" if rank else "earliest"))
        )

    units = materialize(flat_map_texts(keyed_docs, extract_batch_units, _UNIT_SCHEMA))
    if passage_words is None:
        return _merge_spans(find_duplicate_units(units))

    members = expr(
        "collect_list(struct(digest, start - before AS low, `end` + after AS high)) AS members"
    )
    boundary_digests = expr(
        "filter(members, member -> member.low < start OR member.high > `end`).digest"
    )
    spans = materialize(
        _merge_spans(find_duplicate_units(units), members).withColumn(
            "members", boundary_digests
        )
    )
    boundary_units = semi_join(
        units, spans.select(explode("members").alias("digest")), ["digest"]
    )
    passages = materialize(
        _expand_anchors_to_passages(boundary_units, keyed_docs, passage_words)
    )
    return _merge_spans(
        spans.unionByName(find_duplicate_units(passages), allowMissingColumns=True)
    )


def _merge_spans(duplicates: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent duplicate spans within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_bounds = (F.min("start").alias("start"), F.max("end").alias("end"))
    return (
        duplicates.withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("follows_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(*span_bounds, F.min("source_id").alias("source_id"), *aggregates)
        .drop("span")
    )


def _expand_anchors_to_passages(
    units: DataFrame, docs: DataFrame, size: int
) -> DataFrame:
    """Expand ``units`` into one unit for each window of ``size`` words that they represent."""

    def extract_batch_passages(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_passages(texts[rows], ranges[rows], size)
                for rows in iter_text_slices(texts)
            ]
        )

    ranges = expr(
        "collect_list(struct(start - before AS low, `end` + after AS high)) AS reaches"
    )
    candidate_docs = docs.join(
        materialize(units.groupBy(*DOCUMENT_KEY).agg(ranges)), list(DOCUMENT_KEY)
    )
    passages_udf = arrow_udf(
        extract_batch_passages,
        "ARRAY<STRUCT<digest: BIGINT, start: INT, end: INT, is_first: BOOLEAN>>",
    )
    return candidate_docs.select(
        *docs.drop("text").columns,
        inline(passages_udf.asNondeterministic()(valid_text(), "reaches")),
    )


def _extract_passages(texts: pa.Array, ranges: pa.Array, size: int) -> pa.Array:
    """Return, for each text, the units of ``size`` words that lie within one of its ``ranges``."""
    range_text_ids = offsets_to_row_ids(
        sizes_to_offsets(ranges.value_lengths().to_numpy())
    )
    low, high = (field.to_numpy() for field in ranges.flatten().flatten())
    text_list = texts.to_pylist()
    text_ranges = zip(range_text_ids.tolist(), low.tolist(), high.tolist())
    words = split_words(
        pa.array(
            [text_list[text_id][start:end] for text_id, start, end in text_ranges],
            texts.type,
        )
    )

    counts = np.maximum(words.counts - size + 1, 0)
    range_ids = offsets_to_row_ids(sizes_to_offsets(counts))
    first = concat_ranges(words.bounds[:-1], counts)
    text_ids = range_text_ids[range_ids]
    digest = mix64(RollingHash(words.hashes).spans(first, first + size))
    span = words.characters(
        range_ids, np.array([words.starts[first], words.ends[first + size - 1]])
    )
    start, end = (low[range_ids] + span).astype(np.int32)
    columns = {
        "digest": digest.view(np.int64),
        "start": start,
        "end": end,
        "is_first": _is_first_occurrence(text_ids, digest, start),
    }
    units = pa.record_batch(columns).to_struct_array()
    return to_list_array(
        units, sizes_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    )


def _is_first_occurrence(
    text_ids: np.ndarray, digest: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a mask of the units that are the first occurrence of their digest within their text."""
    group_ids = np.unique(digest + text_ids.view(np.uint64), return_inverse=True)[1]
    first_positions = np.full_like(positions, positions.max(initial=0))
    np.minimum.at(first_positions, group_ids, positions)
    return positions == first_positions[group_ids]


def _extract_units(
    words: TokenizedTexts, min_breaks: int, min_words: int, passage_words: int | None
) -> tuple[np.ndarray, ...]:
    """Return each unit's text index and its ``_UNIT_SCHEMA`` columns."""
    hashes = RollingHash(words.hashes)
    word_text_ids = offsets_to_row_ids(words.bounds)
    first, stop, start, end = _split_delimited_units(
        words, word_text_ids, min_breaks, min_words
    )
    unit_groups = [(first, stop, start, end, start, end)]
    if passage_words:
        first, first_window, last_window = _find_anchors(
            words, hashes, min_words, passage_words - min_words + 1
        )
        passage_bounds = (
            words.starts[first_window],
            words.ends[last_window + passage_words - 1],
        )
        unit_groups.append(
            (
                first,
                first + min_words,
                words.starts[first],
                words.ends[first + min_words - 1],
                *passage_bounds,
            )
        )
    first, stop, *byte_offsets = map(np.concatenate, zip(*unit_groups))

    text_ids = word_text_ids[first]
    digest = mix64(hashes.spans(first, stop))
    start, end, low, high = words.characters(text_ids, np.array(byte_offsets)).astype(
        np.int32
    )
    return (
        text_ids,
        digest.view(np.int64),
        start,
        end,
        start - low,
        high - end,
        _is_first_occurrence(text_ids, digest, first),
    )


def _split_delimited_units(
    words: TokenizedTexts, word_text_ids: np.ndarray, min_breaks: int, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the word and byte ranges of lines or paragraphs of at least ``min_words``, including the trailing newline."""
    line_starts = np.union1d(
        np.flatnonzero(words.data == ord("\n")) + 1, words.text_bounds
    )
    line_ids = np.searchsorted(line_starts, words.starts, "right") - 1
    first = np.flatnonzero(
        (np.diff(line_ids, prepend=-min_breaks) >= min_breaks)
        | (np.diff(word_text_ids, prepend=-1) > 0)
    )
    sizes = np.diff(first, append=len(line_ids))
    first, stop = first[sizes >= min_words], (first + sizes)[sizes >= min_words]
    return (
        first,
        stop,
        line_starts[line_ids[first]],
        line_starts[line_ids[stop - 1] + 1],
    )


def _find_anchors(
    words: TokenizedTexts, hashes: RollingHash, ngram_size: int, window_size: int
) -> tuple[np.ndarray, ...]:
    """Find the word n-grams that have the minimum hash in some window of ``window_size`` n-grams.

    Returns the starting word index of each anchor, and of the first and last windows that selected it.
    """
    window_counts = np.maximum(words.counts - ngram_size - window_size + 2, 0)
    ngram_counts = np.where(window_counts > 0, window_counts + window_size - 1, 0)
    first = concat_ranges(words.bounds[:-1], ngram_counts)
    # Pack each n-gram's position into the low 32 bits of its key, so the minimum key also identifies the n-gram.
    keys = mix64(hashes.spans(first, first + ngram_size)) << 32 | first.view(np.uint64)
    min_keys = keys.copy()
    for offset in range(1, window_size):
        np.minimum(min_keys[:-offset], keys[offset:], out=min_keys[:-offset])
    window_starts = concat_ranges(sizes_to_offsets(ngram_counts)[:-1], window_counts)
    anchors = (min_keys[window_starts] & 0xFFFFFFFF).view(np.int64)
    is_first = np.diff(anchors, prepend=-1) != 0
    is_last = np.diff(anchors, append=-1) != 0
    return (
        anchors[is_first],
        first[window_starts[is_first]],
        first[window_starts[is_last]],
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: str | None, removed_spans: list[dict]) -> str | None:
        boundaries = [
            0,
            *(span[field] for span in removed_spans for field in ("start", "end")),
            None,
        ]
        return text and "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )

    chunks = (
        map(remove_from_text, texts[rows].to_pylist(), spans[rows].to_pylist())
        for rows in iter_text_slices(texts)
    )
    return pa.chunked_array(
        [pa.array(list(chunk), texts.type) for chunk in chunks], texts.type
    ).combine_chunks()
