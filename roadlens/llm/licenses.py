"""Detect license notices using MinHash LSH over overlapping windows, followed by an exact containment check.

Templates of similar length share a window size. Windows overlap so that every template-length span of a
text falls entirely within one window. If a span meets the containment threshold, its window has a known
minimum Jaccard similarity to the template, and the number of bands is derived from that similarity.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from roadlens.llm.frames import make_text_udf
from roadlens.llm.notices import NOTICES
from roadlens.llm.vectors import (
    HashIndex,
    sizes_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
    generate_seeds,
)
from roadlens.llm.words import split_words

# Templates are serialized with every task, so their total size is capped.
MAX_TEMPLATE_CHARS = 5_000_000

_MATCHES_TYPE = (
    "ARRAY<STRUCT<license: STRING, containment: DOUBLE, start: INT, end: INT>>"
)
_BLOCKS_PER_WINDOW = 3


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    rows_per_band: int = 2,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Add ``license_matches`` (best first) and the top match's ``license`` (or null) to each row, without a shuffle.

    Each template is a (name, text) pair. It matches if a span of the same length contains at least the fraction
    ``min_containment`` of its distinct shingles. The LSH false negative rate is at most ``miss_probability``.
    A match reports the best span's ``containment`` and its ``start`` and ``end`` offsets in code points.

    Each license is listed at most once, and a match is dropped if a better one covers at least half of its span.
    Ties are broken by longest span, then earliest start. Rows are scanned independently, and null or empty
    texts have no matches.
    """
    index = TemplateIndex(
        templates, min_containment, shingle_words, rows_per_band, miss_probability
    )
    scanned = docs.withColumn(
        "license_matches", make_text_udf(index.scan, _MATCHES_TYPE)("text")
    )
    return scanned.withColumn("license", get("license_matches", 0).license)


def compute_min_bands(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the fewest LSH bands with a false negative rate of at most ``miss_probability`` at this Jaccard similarity."""
    collision_prob = similarity**rows_per_band
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))
    )


@dataclass(frozen=True)
class _Template:
    name: str
    shingles: np.ndarray
    length: int
    needed: int

    @property
    def stride(self) -> int:
        """The power-of-two window stride that guarantees any template-length span fits within one window."""
        return (
            1
            << max(
                0, math.ceil((self.length - 1) / (_BLOCKS_PER_WINDOW - 1)) - 1
            ).bit_length()
        )

    @property
    def least_similarity(self) -> float:
        return self.needed / (
            _BLOCKS_PER_WINDOW * self.stride + len(self.shingles) - self.needed
        )

    def best_stretch(self, shingles: np.ndarray) -> tuple[int, int, int]:
        """Return (count, first hit position, last hit position) for the span with the most distinct template shingles."""
        positions = np.flatnonzero(np.isin(shingles, self.shingles))
        hits = list(zip(positions.tolist(), shingles[positions].tolist()))
        span_counts, left, best = Counter(), 0, (0, 0, 0)
        for position, shingle in hits:
            span_counts[shingle] += 1
            while hits[left][0] <= position - self.length:
                span_counts -= Counter([hits[left][1]])
                left += 1
            if len(span_counts) > best[0]:
                best = (len(span_counts), hits[left][0], position)
        return best


class TemplateIndex:
    """LSH index of template band keys, grouped by window size."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        shingle_words: int,
        rows_per_band: int,
        miss_probability: float,
    ):
        words = split_words(pa.array([text for _, text in templates], pa.string()))
        if not 0 < min_containment <= 1 or (words.counts < shingle_words).any():
            raise ValueError(
                f"min_containment must lie in (0, 1] and a template needs {shingle_words} words"
            )
        if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"Scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time"
            )
        shingles, offsets = words.shingles(shingle_words)
        self._shingle_words = shingle_words
        self._templates = []
        self._sizes = []
        ids_by_stride = defaultdict(list)
        for (name, _), template_shingles in zip(
            templates, np.split(shingles, offsets[1:-1])
        ):
            distinct = np.unique(template_shingles)
            template = _Template(
                name,
                distinct,
                len(template_shingles),
                math.ceil(min_containment * len(distinct) - 1e-9),
            )
            ids_by_stride[template.stride].append(len(self._templates))
            self._templates.append(template)

        for stride, template_ids in ids_by_stride.items():
            members = [self._templates[template_id] for template_id in template_ids]
            bands = compute_min_bands(
                min(member.least_similarity for member in members),
                rows_per_band,
                miss_probability,
            )
            multipliers = (
                generate_seeds(0, bands * rows_per_band).astype(np.uint32) | 1
            ).reshape(bands, rows_per_band)
            keys = [
                key
                for member in members
                for key in _iter_band_keys(member.shingles[:, None], multipliers, 1)
            ]
            self._sizes.append(
                (
                    stride,
                    multipliers,
                    HashIndex(np.concatenate(keys)),
                    np.repeat(template_ids, bands),
                )
            )

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (text, template) index pairs where a window of the text shares a band key with the template."""
        pairs, lengths = set(), np.diff(offsets)
        for stride, multipliers, key_index, template_ids in self._sizes:
            # Pad each text with its last shingle, which separates adjacent texts without changing any MinHash value.
            block_counts = np.where(
                lengths > 0, -(-lengths // stride) + _BLOCKS_PER_WINDOW - 1, 0
            )
            row_ids = offsets_to_row_ids(sizes_to_offsets(block_counts))
            starts = concat_ranges(offsets[:-1], block_counts, stride)
            last_positions = offsets[row_ids + 1] - 1
            padded = shingles[
                np.minimum(starts + np.arange(stride)[:, None], last_positions)
            ]
            for keys in _iter_band_keys(padded, multipliers, _BLOCKS_PER_WINDOW):
                window_idx, key_idx = key_index.matches(keys)
                in_bounds = starts[window_idx] <= last_positions[window_idx]
                pairs.update(
                    zip(
                        row_ids[window_idx[in_bounds]].tolist(),
                        template_ids[key_idx[in_bounds]].tolist(),
                    )
                )
        return pairs

    def scan(self, texts: pa.Array) -> list[list[tuple[str, float, int, int]]]:
        words = split_words(texts)
        shingles, offsets = words.shingles(self._shingle_words)
        matches = [[] for _ in range(len(texts))]
        for row_id, template_id in self.candidates(shingles, offsets):
            template = self._templates[template_id]
            n_matched, first, last = template.best_stretch(
                shingles[offsets[row_id] : offsets[row_id + 1]]
            )
            if n_matched >= template.needed:
                word_offset = words.bounds[row_id]
                span = np.array(
                    [
                        words.starts[word_offset + first],
                        words.ends[word_offset + last + self._shingle_words - 1],
                    ]
                )
                start, end = words.characters(np.array([row_id, row_id]), span).tolist()
                matches[row_id].append(
                    (template.name, n_matched / len(template.shingles), start, end)
                )
        return [_select_best_matches(row_matches) for row_matches in matches]


def _iter_band_keys(
    blocks: np.ndarray, multipliers: np.ndarray, blocks_per_window: int
) -> Iterator[np.ndarray]:
    """Yield each band's keys for all sliding windows of blocks. Each column of ``blocks`` holds one block's shingles."""
    values = blocks.astype(np.uint32)
    n_windows = max(0, values.shape[1] - blocks_per_window + 1)
    for band in multipliers:
        keys = np.zeros(n_windows, np.uint32)
        for multiplier in band:
            block_mins = (values * multiplier).min(axis=0)
            window_mins = block_mins[:n_windows]
            for shift in range(1, blocks_per_window):
                window_mins = np.minimum(
                    window_mins, block_mins[shift : shift + n_windows]
                )
            keys = keys * multiplier + window_mins
        yield keys


def _select_best_matches(
    matches: list[tuple[str, float, int, int]],
) -> list[tuple[str, float, int, int]]:
    selected = {}
    for name, containment, start, end in sorted(
        matches, key=lambda m: (-m[1], m[2] - m[3], m[2], m[0])
    ):
        if all(
            2 * (min(end, better[3]) - max(start, better[2])) < end - start
            for better in selected.values()
        ):
            selected.setdefault(name, (name, containment, start, end))
    return list(selected.values())
