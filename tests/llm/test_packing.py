import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadlens.llm import queries, tokens
from roadlens.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    compute_lower_bound,
    pack_sequences,
)
from roadlens.llm.tokens import tokenize_documents, resolve_tokenizer_path
from roadlens.operators.rows import create_local_dataframe
from tests.llm.support import make_documents, random_text, with_clashing_columns


def expected_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece_index, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def optimal_sequence_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = [
        (*loads[:n], load + first, *loads[n + 1 :])
        for n, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        optimal_sequence_count(rest, capacity, next_loads)
        for next_loads in [*placements, (*loads, first)]
    )


def make_pieces(spark, lengths):
    return create_local_dataframe(
        spark, enumerate(lengths), "doc_id BIGINT, length INT"
    ).coalesce(1)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 30), max_size=7), st.sampled_from([30, 31]))
def test_optimum_is_between_lower_bound_and_best_fit_decreasing(lengths, capacity):
    length_array = np.array(lengths, np.int64)
    bin_ids = best_fit_decreasing(length_array, capacity)
    assert (np.bincount(bin_ids, length_array) <= capacity).all()
    assert (
        sum(lengths) / capacity
        <= compute_lower_bound(length_array, capacity)
        <= optimal_sequence_count(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_dual_feasible_functions_improve_on_total_length_bound():
    assert compute_lower_bound(np.array([51] * 10), 100) == 10
    assert compute_lower_bound(np.array([34] * 12), 100) == 6
    assert compute_lower_bound(np.array([70] * 4 + [35] * 4), 100) == 6


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert best_fit_decreasing(np.array([12, 10, 9, 1]), 20).tolist() == [0, 1, 1, 1]


def test_exchanges_close_best_fit_decreasing_optimality_gap(spark):
    adversarial_df = make_pieces(
        spark, ([51] * 6 + [27] * 6 + [26] * 6 + [22] * 6 + [24] * 6) * 20
    )
    assert (
        count_sequences(pack_sequences(adversarial_df, 100, exchanges=0).collect(), 100)
        == 190
    )
    assert (
        count_sequences(
            pack_sequences(adversarial_df, 100, pieces_per_partition=150).collect(), 100
        )
        < 190
    )

    single_partition_rows = pack_sequences(adversarial_df, 100).collect()
    assert count_sequences(single_partition_rows, 100) == 180
    assert {
        (row.partition_sequences, row.partition_lower_bound)
        for row in single_partition_rows
    } == {(180, 180)}


def test_each_partition_reports_correct_sequence_count_and_lower_bound(spark):
    rng = random.Random(1)
    lengths = [rng.randint(20, 70) for _ in range(900)]
    rows = pack_sequences(
        make_pieces(spark, lengths), 100, pieces_per_partition=130
    ).collect()

    count_sequences(rows, 100)
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    for partition in {row.partition for row in rows}:
        partition_rows = [row for row in rows if row.partition == partition]
        expected = len(
            {row.sequence_id for row in partition_rows}
        ), compute_lower_bound(np.array([row.length for row in partition_rows]), 100)
        assert {
            (row.partition_sequences, row.partition_lower_bound)
            for row in partition_rows
        } == {expected}


def test_handles_edge_case_lengths_and_preserves_extra_columns(spark):
    rows = pack_sequences(
        with_clashing_columns(make_pieces(spark, [None, 0, 10, 5, 5])), 10
    ).collect()
    assert (len(rows), count_sequences(rows, 10)) == (5, 2)
    assert {(row.row, row.piece) for row in rows} == {("own row", "own piece")}
    with pytest.raises(ValueError, match="between 0 and 10"):
        best_fit_decreasing(np.array([11]), 10)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_reference_tokenizer(spark, name):
    texts = [
        None,
        "",
        " \n",
        "It's 12.5%!",
        "a<|endoftext|> <|ENDOFTEXT|>",
        "é ́İ ΑΣ 中😀\x00\x1c",
    ]
    rows = [
        *enumerate([*texts, "a " * 15, "a " * 16, random_text(1, 3000)]),
        (3, texts[3]),
        (None, "no id"),
    ]
    pieces_df = tokenize_documents(
        with_clashing_columns(make_documents(spark, rows)),
        resolve_tokenizer_path(name),
        16,
        0,
    )
    assert Counter(map(tuple, pieces_df.collect())) == Counter(
        expected_pieces(rows, name, 16)
    )


def test_word_cache_matches_reference_tokenizer_across_evictions(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_CACHED_IDS", 2000)
    tokenizer_json = Path(resolve_tokenizer_path(queries.TOKENIZER_FILENAME)).read_text(
        "utf-8"
    )
    encoder = tokens._build_encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(1)
    for _ in range(30):
        texts = [
            "".join(rng.choices("aAbs'1.É \n\t\x0b\x85 ́", k=rng.randint(0, 90)))
            for _ in range(9)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_assembled_sequences_preserve_all_pieces(spark):
    rows = list(
        enumerate([random_text(n, n) for n in range(25)] + [random_text(0, 30_000)])
    )
    packed_df = pack_sequences(
        tokenize_documents(
            make_documents(spark, rows),
            resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
            32,
            0,
        ),
        32,
    )
    recovered = Counter()
    for sequence in assemble_sequences(packed_df, 32, pad_id=7).collect():
        *parts, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [7] * (32 - sum(sequence.lengths))
        recovered.update(zip(sequence.doc_ids, (part.tobytes() for part in parts)))
    assert recovered == Counter(
        (piece[0], piece[4])
        for piece in expected_pieces(rows, queries.TOKENIZER_FILENAME, 32)
    )


def test_handles_empty_input(spark):
    assert queries.packing_plan(make_documents(spark, [])).count() == 0


def test_corpus_packing_is_within_one_sequence_of_token_count_bound(
    spark, sample, corpus
):
    rows = queries.packed_sequences(spark, sample.folder).collect()
    expected = expected_pieces(
        [(doc_id, row.text) for doc_id, row in corpus.items()],
        queries.TOKENIZER_FILENAME,
        2048,
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert count_sequences(rows, 2048) <= sum(row.length for row in rows) // 2048 + 2
