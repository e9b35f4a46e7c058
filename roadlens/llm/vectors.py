"""Hashing and ragged arrays in NumPy, for the code that runs inside tasks.

A ragged array is one flat array of values plus ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one, so that every bit depends on all others."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def generate_seeds(start: int, stop: int) -> np.ndarray:
    """A stretch of one fixed sequence of random 64-bit values."""
    return mix64(np.arange(start + 1, stop + 1, dtype=np.uint64) * GOLDEN_RATIO_64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_ids(bounds: np.ndarray) -> np.ndarray:
    """The row of every value of a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(
    starts: np.ndarray | int, sizes: np.ndarray, step: int = 1
) -> np.ndarray:
    """For each row, ``size`` numbers counting up from its ``start``, all in one flat array."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1] * step, sizes) + np.arange(
        0, bounds[-1] * step, step
    )


def iter_chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive runs whose sizes add up to at most ``limit``; a larger row stands alone."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class RollingHash:
    """Polynomial hashes of any spans of one array, each in constant time."""

    def __init__(self, values: np.ndarray):
        inverse = pow(int(GOLDEN_RATIO_64), -1, 2**64)
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), GOLDEN_RATIO_64)),
            out=self._prefixes[1:],
        )
        self._unshift = np.cumprod(np.full(len(values) + 1, inverse, np.uint64))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]


class HashIndex:
    """Finds hashed keys, of which few are present, in a fixed array that may repeat keys."""

    _SLOTS = 2**18

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        self._occupied = np.zeros(self._SLOTS, bool)
        self._occupied[keys % self._SLOTS] = True

    def matches(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions, among the probes and among the table's keys, of every equal pair."""
        likely = np.flatnonzero(
            self._occupied.take((probes & (self._SLOTS - 1)).astype(np.intp))
        )
        first, last = (
            np.searchsorted(self._keys, probes[likely], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(likely, last - first),
            self._order[concat_ranges(first, last - first)],
        )
