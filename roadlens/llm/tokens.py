"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from roadlens.llm.frames import flat_map_texts
from roadlens.llm.vectors import (
    sizes_to_offsets,
    iter_chunks,
    offsets_to_row_ids,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2**22
_MAX_CACHED_IDS = 2**23
_BYTES_PER_CALL = 2**12
_PROBE = " It's  a\tprobe,\n\n12 34 . . <|end|> É ΑΣ\r\n's e ́ "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return one row per chunk.

    The columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (binary, little-endian uint32).
    Only documents longer than ``max_tokens`` are split, into full chunks and a remainder. A null or empty
    text yields just ``end_id``. Every row gets its own chunks, even if its id is null or duplicated.
    The tokenizer file is only needed on the driver.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batch(texts: pa.Array) -> Iterator[tuple]:
        # Python workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _build_encoder(
                broadcast_state.value["definition"]
            )
        ids, bounds = broadcast_state.value["encoder"].encode(texts)
        ids = np.insert(ids, bounds[1:], end_id)
        token_counts = np.diff(bounds) + 1
        chunk_counts = -(-token_counts // max_tokens)
        text_ids = offsets_to_row_ids(sizes_to_offsets(chunk_counts))
        chunk_ids = concat_ranges(0, chunk_counts)
        lengths = np.minimum(
            token_counts[text_ids] - chunk_ids * max_tokens, max_tokens
        )
        offsets = (sizes_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
        packed_ids = pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )
        yield text_ids, chunk_ids.astype(
            np.int32
        ), chunk_ids * max_tokens, lengths, packed_ids

    schema = "piece INT, start BIGINT, length BIGINT, ids BINARY"
    return flat_map_texts(
        docs.select("doc_id", "text"), tokenize_batch, schema, _SLICE_BYTES
    )


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [_ids(self._tokenizer, text) for text in texts.to_pylist()]
        return np.concatenate(encoded), sizes_to_offsets([len(ids) for ids in encoded])


class _WordEncoder:
    """Encoder for tokenizers that drop whitespace, where a text's ids are the concatenated ids of its words.

    Each distinct word is tokenized once and then stored in a size-bounded cache.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Words never contain a newline, so a newline token can delimit the words batched into one call.
        tokenizer.add_special_tokens(["\n"])
        self._tokenizer = tokenizer
        self._separator = tokenizer.token_to_id("\n")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        entries = self._entries(dict_encoded.dictionary.cast(pa.string()))[
            dict_encoded.indices.to_numpy()
        ]
        starts = self._bounds[entries]
        sizes = self._bounds[entries + 1] - starts
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.offsets.to_numpy()],
        )

    def _forget(self) -> None:
        self._words, self._ids, self._bounds = (
            pa.array([], pa.string()),
            np.zeros(0, ID_TYPE),
            sizes_to_offsets([]),
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, adding any that are missing."""
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        entries = np.full(len(words), -1)
        entries[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        cache_misses = np.flatnonzero(entries < 0)
        if len(cache_misses):
            entries[cache_misses] = len(self._words) + np.arange(len(cache_misses))
            self._learn(words.take(cache_misses))
        return entries

    def _learn(self, words: pa.Array) -> None:
        word_array = words.to_numpy(zero_copy_only=False)
        batches = iter_chunks(pc.binary_length(words).to_numpy(), _BYTES_PER_CALL)
        ids = np.concatenate(
            [
                _ids(self._tokenizer, "\n".join(word_array[batch]) + "\n")
                for batch in batches
            ]
        )
        ends = np.flatnonzero(ids == self._separator) - np.arange(len(words))
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids[ids != self._separator]])


def _build_encoder(definition: str) -> _TextEncoder | _WordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    per_word_ids = np.concatenate([_ids(tokenizer, word) for word in _PROBE.split()])
    return (
        _WordEncoder
        if np.array_equal(_ids(tokenizer, _PROBE), per_word_ids)
        else _TextEncoder
    )(tokenizer)


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )
