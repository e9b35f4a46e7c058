"""Probability Jaccard similarity of weighted shingles: ProbMinHash signatures (Ertl, 2020) and the exact value.

For texts without a repeated shingle it equals the ordinary Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadlens.llm.vectors import (
    GOLDEN_RATIO_64,
    mix64,
    offsets_to_row_ids,
    generate_seeds,
)
from roadlens.llm.words import split_words, count_values_per_row

_COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class ShingleBags:
    """The distinct shingles of a batch of texts, sorted ascending within each, with weights that sum to 1 per text."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.bounds[text], self.bounds[text + 1])
        return self.shingles[text_slice], self.weights[text_slice]


def build_weighted_shingles(texts: pa.Array, size: int) -> ShingleBags:
    """Build shingle bags weighted by 1 + ln(count), so that a heavily repeated phrase doesn't dominate."""
    shingles, counts, bounds = count_values_per_row(*split_words(texts).shingles(size))
    text_ids = offsets_to_row_ids(bounds)
    weights = 1 + np.log(counts)
    return ShingleBags(
        shingles, weights / np.bincount(text_ids, weights)[text_ids], bounds
    )


def compute_fingerprints(bags: ShingleBags, salt: int) -> np.ndarray:
    """Return a 64-bit hash of each bag's shingles and weights."""
    terms = mix64(
        mix64(bags.shingles + salt) + bags.weights.astype(np.float32).view(np.uint32)
    )
    totals = np.zeros(len(bags), np.uint64)
    np.add.at(totals, offsets_to_row_ids(bags.bounds), terms)
    return totals.view(np.int64)


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute ProbMinHash signatures: for each text and slot, the shingle with the earliest arrival time.

    Two texts match in a slot with probability equal to their similarity. Each shingle seeds its own Poisson
    process, with its weight as the rate, and every arrival is assigned to a random slot. Sampling stops for
    a shingle once its time passes its text's largest slot minimum, which for long texts takes one arrival.
    """
    min_times = np.full(len(bags) * num_slots, np.inf)
    signatures = np.zeros(len(bags) * num_slots, np.uint64)
    shingles = bags.shingles[:, None]
    weights = bags.weights[:, None]
    text_ids = offsets_to_row_ids(bags.bounds)
    elapsed, num_draws = np.zeros_like(weights), 0
    while len(text_ids):
        batch_size = max(1, num_draws // 2)
        random_bits = mix64(
            shingles + generate_seeds(num_draws, num_draws + batch_size)
        )
        intervals = (
            -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / weights
        )
        times = elapsed + (intervals.cumsum(axis=1) if batch_size > 1 else intervals)
        slot_ids = text_ids[:, None] * num_slots + (
            (random_bits & 0xFFFFFF) * num_slots >> 24
        ).view(np.int64)
        np.minimum.at(min_times, slot_ids.ravel(), times.ravel())
        is_earliest = times == min_times[slot_ids]
        signatures[slot_ids[is_earliest]] = np.broadcast_to(
            shingles, is_earliest.shape
        )[is_earliest]

        active = np.flatnonzero(
            times[:, -1] < min_times.reshape(-1, num_slots).max(axis=1)[text_ids]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_ids = text_ids[active]
        elapsed = times[active, -1:]
        num_draws += batch_size
    return signatures.reshape(-1, num_slots)


def compute_band_keys(
    bags: ShingleBags, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return one LSH key per text and band, hashing the band's index and its ``rows_per_band`` slots."""
    banded = compute_signatures(bags, num_bands * rows_per_band).reshape(
        -1, rows_per_band, num_bands
    )
    keys = generate_seeds(0, num_bands)
    for row in range(rows_per_band):
        keys = mix64(keys * GOLDEN_RATIO_64 + banded[:, row])
    return keys.view(np.int64)


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i), for bags with weights x and y.

    Sorted by x / y, the maximum is the y term before i and the x term from i on, so two cumulative sums
    replace the inner sum. Shingles that occur in only one bag sort to the two ends.
    """
    _, left_idx, right_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(left[1][left_idx] / right[1][right_idx])
    x = left[1][left_idx][order]
    y = right[1][right_idx][order]
    x_suffix_sum = 1 - np.cumsum(x) + x
    y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def compute_similarity_upper_bounds(bags: ShingleBags) -> np.ndarray:
    """Return a matrix of upper bounds on pairwise bag similarity, which are exact for uniform weights.

    If a and b are the total weights that two bags give their shared shingles, the bound is 1 / (1/a + 1/b - 1).
    """
    _, shingle_ids, doc_freq = np.unique(
        bags.shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    column_ids = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
    text_ids = offsets_to_row_ids(bags.bounds)[is_shared]
    weights = bags.weights[is_shared]

    shared_weights = np.zeros((len(bags), len(bags)), np.float32)
    num_columns = column_ids.max(initial=-1) + 1
    for start in range(0, num_columns, _COLUMNS_PER_PRODUCT):
        in_block = (column_ids >= start) & (column_ids < start + _COLUMNS_PER_PRODUCT)
        dense = np.zeros(
            (len(bags), min(_COLUMNS_PER_PRODUCT, num_columns - start)), np.float32
        )
        dense[text_ids[in_block], column_ids[in_block] - start] = weights[in_block]
        shared_weights += dense @ np.sign(dense).T
    # The margin covers single-precision rounding.
    inverse = 1 / (shared_weights + 1e-3)
    return 1 / (inverse + inverse.T - 1)
