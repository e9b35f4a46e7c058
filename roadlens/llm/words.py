"""Vectorised word and shingle hashing over the UTF-8 bytes of a batch of texts."""

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadlens.llm.vectors import (
    GOLDEN_RATIO_64,
    RollingHash,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

_SPACE, _LETTER, _SYMBOL = range(3)


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    return _LETTER if unicodedata.category(character)[0] in "LMN" else _SYMBOL


_BYTE_CLASSES = bytes(
    _classify_char(chr(byte)) if byte < 128 else _LETTER for byte in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as a ragged array of word hashes, with each word's byte offsets in ``data``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word shingles and their row offsets.

        A text with at least one word but fewer than ``size`` produces a single shingle.
        """
        word_counts = self.counts
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        lengths = np.repeat(np.minimum(word_counts, size), shingle_counts)
        return mix64(
            RollingHash(self.hashes).spans(starts, starts + lengths)
        ), sizes_to_offsets(shingle_counts)

    def characters(self, row_ids: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets in the given texts, also valid before lowercasing."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.text_bounds[row_ids]
        return (
            byte_offsets
            - starts
            - (
                np.searchsorted(continuations, byte_offsets)
                - np.searchsorted(continuations, starts)
            )
        )


def split_words(texts: pa.Array, symbols: bool = False) -> TokenizedTexts:
    """Split texts into lowercase words, defined as runs of Unicode letters, marks and digits.

    If ``symbols`` is true, each run of other non-whitespace characters also counts as a word.
    """
    lowered = pc.utf8_lower(texts.fill_null(""))
    text_offsets = sizes_to_offsets(pc.binary_length(lowered).to_numpy())
    num_bytes = int(text_offsets[-1])
    padded = (
        bytearray(lowered.buffers()[2][:num_bytes] if num_bytes else b"") + b" " * 8
    )
    data = np.frombuffer(padded, np.uint8)
    byte_classes = np.frombuffer(padded.translate(_BYTE_CLASSES), np.uint8)
    _classify_non_ascii(data, byte_classes)

    is_boundary = np.empty(num_bytes + 1, bool)
    np.not_equal(
        byte_classes[:num_bytes], byte_classes[1 : num_bytes + 1], out=is_boundary[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_classes = byte_classes[boundaries[:-1]]
    word_runs = np.flatnonzero(
        run_classes != _SPACE if symbols else run_classes == _LETTER
    )
    starts = boundaries[word_runs]
    ends = boundaries[1:][word_runs]
    return TokenizedTexts(
        _hash_bytes(data, starts, ends),
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
        data,
        text_offsets,
    )


def count_values_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts within the row, and the new row offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _classify_non_ascii(data: np.ndarray, byte_classes: np.ndarray) -> None:
    """Update ``byte_classes`` in place for non-ASCII characters, such as dashes and no-break spaces."""
    positions = np.flatnonzero(data >= 128)
    non_ascii_bytes = data[positions]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    code_point_classes = np.zeros(int(code_points.max(initial=0)) + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        code_point_classes[code_point] = _classify_char(chr(code_point))
    byte_classes[positions] = code_point_classes[code_points][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]


def _hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte blocks. ``data`` must have eight bytes of padding after the last span."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = blocks[starts] << (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        offsets_from_end = concat_ranges(8, tail_counts, step=8)
        tail_hashes = mix64(
            blocks[np.repeat(ends[long_spans], tail_counts) - offsets_from_end]
            + offsets_from_end.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
    return mix64(hashes)
