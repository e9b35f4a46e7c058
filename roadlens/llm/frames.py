"""Shared Spark helpers for corpus operators: materialization, document keys and Arrow UDF wrappers."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from roadlens.llm.vectors import iter_chunks
from roadlens.session import new_scratch_path, session_settings

# Approximate bytes of text per kernel call, chosen so that the kernel's arrays fit in the CPU cache.
SLICE_BYTES = 2**19
# Minimum bytes counted per row, which caps the number of rows in a slice.
_ROW_BYTES = 256

DOCUMENT_KEY = ("doc_id", "version")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory so that it survives executor loss.

    The upstream shuffle files are not needed after the write, so immediate shuffle cleanup is enabled.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def version() -> Column:
    """Return a hash of ``text`` to distinguish rows with the same ``doc_id``."""
    return xxhash64(coalesce("text", lit("")))


def select_keyed_documents(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``DOCUMENT_KEY``, ``text`` and ``extra_cols`` from rows with a non-null ``doc_id``."""
    return docs_df.filter(col("doc_id").isNotNull()).select(
        "doc_id", version().alias("version"), "text", *extra_cols
    )


def with_findings(
    docs_df: DataFrame, findings_df: DataFrame, col_name: str
) -> DataFrame:
    """Left join the array column ``col_name`` from ``findings_df``, which must be unique on ``DOCUMENT_KEY``.

    Unmatched documents get an empty array.
    """
    keyed_df = docs_df.select(
        "doc_id", version().alias("version"), struct("*").alias("row")
    )
    findings_col = coalesce(
        col_name, array().cast(findings_df.schema[col_name].dataType)
    )
    joined_df = keyed_df.join(findings_df, list(DOCUMENT_KEY), "left")
    return joined_df.select(
        col("row").withField(col_name, findings_col).alias("row")
    ).select("row.*")


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` labelled ids, sampled by id hash.

    The limit keeps the labels small enough to broadcast. Null labels are ignored, and the maximum
    label is used when an id has several.
    """
    unique_labels_df = (
        labels_df.select("doc_id", label_col)
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    sample_df = unique_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    return (
        docs_df.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .select("text", "label")
    )


def valid_text(text: Column | str = "text") -> Column:
    """Sanitize text for kernels: convert nulls to empty strings and replace malformed UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_text_slices(
    *texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split aligned text columns into row slices of bounded byte size."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in texts
    )
    return iter_chunks(np.maximum(row_sizes, _ROW_BYTES), slice_bytes)


def make_text_udf(
    kernel: Callable[..., Sequence], result_type: str
) -> Callable[..., Column]:
    """Build a UDF from a kernel that maps Arrow text arrays to one value per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_kernel(*texts: pa.Array) -> pa.Array:
        chunks = [
            kernel(*(column[row_slice] for column in texts))
            for row_slice in iter_text_slices(*texts)
        ]
        return pa.concat_arrays(
            [pa.array(chunk, arrow_type) for chunk in chunks or [[]]]
        )

    # Mark the UDF nondeterministic, or Spark would inline it into filters on its result and evaluate it twice.
    text_udf = arrow_udf(apply_kernel, result_type).asNondeterministic()
    return lambda *texts: text_udf(*map(valid_text, texts))


def flat_map_texts(
    df: DataFrame,
    kernel: Callable[[pa.Array], Iterable[Sequence]],
    new_cols_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map each row, replacing ``text`` with the ``new_cols_ddl`` columns and streaming output in small batches.

    Each batch the kernel yields holds the input row index of every output row, then one array per new column.
    """
    passthrough_schema = df.drop("text").schema
    output_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(new_cols_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    passthrough_names = passthrough_schema.names

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], slice_bytes=slice_bytes):
                for row_idx, *new_cols in kernel(batch["text"][row_slice]):
                    passthrough_cols = [
                        batch[name][row_slice].take(row_idx)
                        for name in passthrough_names
                    ]
                    yield pa.record_batch(
                        [*passthrough_cols, *new_cols], schema=arrow_schema
                    )

    return df.withColumn("text", valid_text()).mapInArrow(
        flat_map_batches, output_schema
    )
