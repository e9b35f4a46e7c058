"""Bin-pack document pieces into fixed-length training sequences, with a provable bound on the optimality gap.

Each partition is packed using best-fit decreasing. Dual-feasible functions (Fekete and Schepers, 2001) give a
lower bound on its sequence count, and a packing that meets the bound is provably optimal. Partitions with
an optimality gap are paired up and repacked together.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from roadlens.llm.frames import materialize
from roadlens.llm.tokens import ID_TYPE

_PLAN_SCHEMA = "row BIGINT, length BIGINT, partition BIGINT, slot BIGINT, offset BIGINT, sequences BIGINT, bound BIGINT"
_DUAL_FEASIBLE_STEPS = np.arange(1, 21)[:, None]


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 50_000,
    exchanges: int = 3,
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` in that sequence. Requires a ``length`` column.

    Also adds ``partition``, ``partition_sequences`` and ``partition_lower_bound``. Rows are hash-partitioned on a
    generated row id to avoid skew from any source or id. Partitions with an optimality gap are repacked for at
    most ``exchanges`` rounds. The bound is not always attainable, so those columns may still show a gap.

    Duplicate rows are packed separately. A null length counts as 0, and a length outside [0, ``capacity``] is an error.
    """
    # Materialize the row ids before use so they are stable across task retries.
    indexed = materialize(
        pieces.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("piece")
        )
    )
    n_partitions = max(1, -(-indexed.count() // pieces_per_partition))

    def pack_partition(pdf: pd.DataFrame) -> pd.DataFrame:
        return _build_partition_plan(
            pdf.assign(slot=best_fit_decreasing(pdf["length"].to_numpy(), capacity)),
            capacity,
        )

    def repack_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        return _repack_unfilled_sequences(pdf, capacity)

    plan = materialize(
        indexed.select(
            "row", coalesce("piece.length", lit(0)).cast("bigint").alias("length")
        )
        .withColumn("partition", pmod(xxhash64("row"), lit(n_partitions)))
        .groupBy("partition")
        .applyInPandas(pack_partition, _PLAN_SCHEMA)
    )
    has_gap = col("sequences") > col("bound")
    for round_idx in range(min(exchanges, max(1, (n_partitions - 1).bit_length()))):
        if plan.filter(has_gap).isEmpty():
            break
        pairs = plan.filter(has_gap).groupBy(
            col("partition").bitwiseOR(1 << round_idx).alias("pair")
        )
        plan = materialize(
            plan.filter(~has_gap).unionByName(
                pairs.applyInPandas(repack_pair, _PLAN_SCHEMA)
            )
        )

    packed_piece = (
        col("piece")
        .withField("sequence_id", shiftleft("partition", 32) + col("slot"))
        .withField("offset", col("offset"))
        .withField("partition", col("partition"))
        .withField("partition_sequences", col("sequences"))
        .withField("partition_lower_bound", col("bound"))
    )
    return (
        indexed.join(plan, "row").select(packed_piece.alias("piece")).select("piece.*")
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per packed sequence, with its padded token ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .withColumns(
            {
                "ids": padded,
                "doc_ids": col("parts.doc_id"),
                "lengths": col("parts.length"),
            }
        )
        .drop("parts")
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's 0-based sequence index, placing pieces longest first into the fullest sequence with room."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Lengths must lie between 0 and {capacity}")
    slots = np.empty(len(lengths), np.int64)
    open_bins = []
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, slot = open_bins.pop(best_fit)
        elif length or not n_bins:
            free_space = capacity
            slot = n_bins
            n_bins = n_bins + 1
        else:
            free_space, slot = 0, 0
        slots[piece_idx] = slot
        if free_space > length:
            insort(open_bins, (free_space - length, slot))
    return slots


def compute_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences in any packing.

    A dual-feasible function maps lengths so that pieces that fit together still fit, so the mapped total
    also gives a bound. The functions used here drop pieces shorter than a margin and round up those within
    that margin of the capacity, both alone and composed with each of twenty staircase functions.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    bound = min(1, len(lengths))
    for margin in {0, capacity // 2, *sizes[2 * sizes <= capacity].tolist()}:
        mapped = np.where(
            sizes > capacity - margin, capacity, np.where(sizes < margin, 0, sizes)
        )
        steps, remainder = np.divmod(mapped * (_DUAL_FEASIBLE_STEPS + 1), capacity)
        staircase_totals = (
            np.where(remainder == 0, mapped * _DUAL_FEASIBLE_STEPS, steps * capacity)
            @ counts
        )
        bound = max(
            bound,
            -(-(mapped @ counts) // capacity),
            (-(-staircase_totals // (_DUAL_FEASIBLE_STEPS[:, 0] * capacity))).max(),
        )
    return int(bound)


def _build_partition_plan(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Add piece offsets, the sequence count and the lower bound to one partition's rows."""
    slots = np.unique(pdf["slot"], return_inverse=True)[1]
    return pdf.assign(
        slot=slots,
        offset=pdf.groupby("slot")["length"].cumsum() - pdf["length"],
        sequences=slots.max() + 1,
        bound=compute_lower_bound(pdf["length"].to_numpy(), capacity),
    )


def _repack_unfilled_sequences(pdf: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack the unfilled sequences of one or two partitions together, keeping the result if it uses fewer sequences."""
    sequences = pdf.groupby(["partition", "slot"])
    is_unfilled = (sequences["length"].transform("sum") < capacity).to_numpy()
    slots = sequences.ngroup().to_numpy(copy=True)
    slots[is_unfilled] = sequences.ngroups + _repack_with_exact_fills(
        pdf["length"].to_numpy()[is_unfilled], capacity
    )
    used_slots, slots = np.unique(slots, return_inverse=True)
    if len(used_slots) >= sequences.ngroups:
        return pdf
    partitions = np.unique(pdf["partition"])
    reassigned = pdf.assign(slot=slots, partition=partitions[slots % len(partitions)])
    return pd.concat(
        _build_partition_plan(group, capacity)
        for _, group in reassigned.groupby("partition")
    )


def _repack_with_exact_fills(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Group pieces into sets that fill a sequence exactly, then pack the rest using best-fit decreasing.

    Without the exact-fill pass, best-fit decreasing would mostly reproduce the previous packing.
    """
    pieces_by_length = defaultdict(list)
    for piece_idx in np.argsort(-lengths, kind="stable").tolist():
        pieces_by_length[int(lengths[piece_idx])].append(piece_idx)
    pieces_by_length.pop(0, None)
    slots, n_filled = np.full(len(lengths), -1), 0
    for longest in list(pieces_by_length):
        while pieces_by_length[longest]:
            piece_idx = pieces_by_length[longest].pop()
            if not (
                fill_lengths := _find_exact_fill(pieces_by_length, capacity - longest)
            ):
                break
            slots[
                [
                    piece_idx,
                    *(pieces_by_length[length].pop() for length in fill_lengths),
                ]
            ] = n_filled
            n_filled += 1
        del pieces_by_length[longest]
    slots[slots < 0] = n_filled + best_fit_decreasing(lengths[slots < 0], capacity)
    return slots


def _find_exact_fill(pieces_by_length: dict[int, list[int]], target: int) -> list[int]:
    """Return available piece lengths that sum to ``target``, or an empty list if no such subset exists.

    Longer pieces are tried first to save short ones for filling gaps. Subset sum is solved with a bitset:
    bit n of ``sums`` is set if a subset of the lengths tried so far sums to n.
    """
    sums, history, selected = 1, [], []
    for length in (
        length
        for length, pieces in pieces_by_length.items()
        for _ in range(min(len(pieces), target // length))
    ):
        history.append((length, sums))
        sums = (sums | sums << length) & ((2 << target) - 1)
        if sums >> target:
            break
    else:
        return []
    for length, prev_sums in reversed(history):
        if not prev_sums >> target & 1:
            selected.append(length)
            target -= length
    return selected
