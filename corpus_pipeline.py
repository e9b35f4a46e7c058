"""Five-stage pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

``DATA`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the previous
stage's output, and all but the last preserve the input column names and types, including any extra columns.
Empty input produces empty output. See ``roadlens.llm`` for how null, empty and very long texts are handled.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from roadlens.llm.decontamination import find_contamination
from roadlens.llm.frames import materialize
from roadlens.llm.line_dedup import dedup_lines
from roadlens.llm.near_dedup import drop_near_duplicates
from roadlens.llm.queries import packing_plan, read_table
from roadlens.llm.toxicity import fit_severity, score_toxicity
from roadlens.session import create_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that are more likely toxic than not. Null texts, empty texts and duplicate rows are also scored."""
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_metadata(
        score_toxicity(_pack_metadata(docs), model).filter(~col("toxic"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, update ``n_chars`` and drop rows that become blank. Null and empty texts are retained."""
    deduped_df = _unpack_metadata(
        dedup_lines(_pack_metadata(docs)).filter(
            (size("removed_lines") == 0) | col("text").rlike(r"\S")
        )
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are retained."""
    flagged_df = find_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged_df.filter(~col("contaminated")))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence. A null or empty text is one end-of-document token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Nest the metadata in a ``row`` struct, with ``text`` blanked, so operator output columns cannot overwrite it."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_metadata(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    data, output = sys.argv[1:]
    run(create_session(), data).write.parquet(output)
