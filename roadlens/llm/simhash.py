"""64-bit SimHash fingerprints of sliding windows, and exact search among fingerprints by Hamming distance."""

from collections.abc import Iterator

import numpy as np

from roadlens.llm.vectors import sizes_to_offsets, iter_chunks, concat_ranges

# A window's 64 counters take one byte each.
MAX_WINDOW = 255

_BLOCKS, _BLOCK_VALUES = 4, 2**16
_BLOCK_OFFSETS = np.arange(_BLOCKS) * _BLOCK_VALUES
_COMPARISONS_PER_BATCH = 2**20


def compute_cumulative_bit_counts(features: np.ndarray) -> np.ndarray:
    """Return prefix sums where row i counts, for each of the 64 bits, the features before i with that bit set.

    Counters are packed eight per uint64. They overflow into each other, but the difference of two rows
    is exact if they are at most ``MAX_WINDOW`` apart.
    """
    counts = np.zeros((len(features) + 1, 8), np.uint64)
    np.cumsum(
        np.unpackbits(features.view(np.uint8)).view(np.uint64).reshape(-1, 8),
        axis=0,
        out=counts[1:],
    )
    return counts


def compute_fingerprints(
    start_counts: np.ndarray, end_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return each window's SimHash (bitwise majority) from its pair of ``compute_cumulative_bit_counts`` rows."""
    return np.packbits(
        (end_counts - start_counts).view(np.uint8) > window_size // 2
    ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012), which finds every fingerprint within ``radius`` bits of a query.

    Two such fingerprints differ by at most ``radius // 4`` bits in one of their four 16-bit blocks. Each
    fingerprint is indexed under all block values within that distance of its own, so a query takes four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._indexed, self._radius = fingerprints, radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.int32)
        slots = (
            self._slots(fingerprints).astype(np.int32)[:, None] ^ flip_masks
        ).ravel()
        self._entries = (np.argsort(slots) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self._bounds = sizes_to_offsets(
            np.bincount(slots, minlength=_BLOCKS * _BLOCK_VALUES)
        ).astype(np.int32)
        self._occupied = np.diff(self._bounds) > 0

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, fingerprint) indices for all pairs within the radius, each up to 4 times."""
        slots = self._slots(queries)
        lookups = np.flatnonzero(self._occupied.take(slots))
        starts = self._bounds[slots[lookups]]
        sizes = self._bounds[slots[lookups] + 1] - starts
        for batch in iter_chunks(sizes, _COMPARISONS_PER_BATCH):
            query_ids = np.repeat(lookups[batch] // _BLOCKS, sizes[batch])
            candidate_ids = self._entries[concat_ranges(starts[batch], sizes[batch])]
            matches = np.flatnonzero(
                np.bitwise_count(queries[query_ids] ^ self._indexed.take(candidate_ids))
                <= self._radius
            )
            yield query_ids[matches], candidate_ids[matches]

    @staticmethod
    def _slots(fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint16).reshape(-1, _BLOCKS) + _BLOCK_OFFSETS
        ).ravel()
