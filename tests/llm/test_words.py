import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from roadlens.llm.frames import (
    sample_labelled_documents,
    materialize,
    make_text_udf,
    iter_text_slices,
)
from roadlens.llm.vectors import HashIndex, offsets_to_row_ids
from roadlens.llm.words import split_words, count_values_per_row
from roadlens.operators.rows import create_local_dataframe
from roadlens.session import session_settings
from tests.llm.support import make_documents, reference_shingles

TEXTS = st.lists(
    st.none()
    | st.text("aAbéÉ7 \n\t.-— 中😀́Ⱥ", max_size=30)
    | st.text("ab", max_size=40)
)


def assert_same_partition(values, hashes):
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_words_and_offsets_match_reference_regex(texts, include_symbols):
    pattern = r"[\p{L}\p{M}\p{N}]+" + (
        r"|[^\p{L}\p{M}\p{N}\s]+" if include_symbols else ""
    )
    expected = [
        (row_id, match)
        for row_id, text in enumerate(texts)
        for match in regex.finditer(pattern, text or "")
    ]

    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], include_symbols)

    row_ids = offsets_to_row_ids(words.bounds)
    spans = zip(
        row_ids,
        words.characters(row_ids, words.starts),
        words.characters(row_ids, words.ends),
    )
    assert list(spans) == [(row_id, *match.span()) for row_id, match in expected]
    assert_same_partition([match[0].lower() for _, match in expected], words.hashes)


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=30)), st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    hashes, offsets = split_words(pa.array(texts, pa.string())).shingles(size)
    assert_same_partition(
        [shingle for text in texts for shingle in reference_shingles(text, size)],
        hashes,
    )

    _, counts, distinct_offsets = count_values_per_row(hashes, offsets)
    assert np.diff(distinct_offsets).tolist() == [
        len(set(reference_shingles(text, size))) for text in texts
    ]
    assert counts.sum() == len(hashes)


def test_hash_index_returns_all_matching_pairs():
    index = HashIndex(np.array([7, 2**18 + 7, 7, 9], np.uint64))
    assert sorted(zip(*index.matches(np.array([9, 2**19 + 7, 7], np.uint64)))) == [
        (0, 3),
        (2, 0),
        (2, 2),
    ]


def test_slices_respect_byte_limit_and_isolate_oversized_text():
    texts = pa.array(["a" * 400, None, "b" * 5000, "c" * 600, "d" * 600])
    assert list(iter_text_slices(texts, slice_bytes=1000)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_text_udf_sanitizes_malformed_utf8(spark):
    # The bytes are intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(
        lit(b"one \xff\xc3 two").cast("string").alias("text")
    )
    count_words = make_text_udf(lambda texts: split_words(texts).counts, "BIGINT")
    assert malformed_df.select(count_words("text")).first()[0] == 2


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_labelled_sample_respects_limit_and_skips_null_labels(spark):
    labels = create_local_dataframe(
        spark,
        [(0, None), (None, 1), (1, 0), *((n, 1) for n in range(1, 9))],
        "doc_id LONG, y INT",
    )
    docs = make_documents(spark, map(str, range(12)))
    assert sorted(
        map(tuple, sample_labelled_documents(docs, labels, "y", 99).collect())
    ) == [(str(n), 1) for n in range(1, 9)]
    assert sample_labelled_documents(docs, labels, "y", 3).count() == 3
