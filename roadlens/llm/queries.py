"""The corpus operators with their production settings. Each query takes a Spark session and a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, avg, coalesce, col, crc32, lit, size

from roadlens.llm import packing, warc
from roadlens.llm.decontamination import find_contamination
from roadlens.llm.frames import sample_labelled_documents
from roadlens.llm.importance import importance_resample
from roadlens.llm.licenses import scan_licenses
from roadlens.llm.line_dedup import dedup_lines
from roadlens.llm.near_dedup import cluster_near_duplicates
from roadlens.llm.passage_dedup import dedup_passages
from roadlens.llm.quality_rules import filter_by_rules
from roadlens.llm.tokens import tokenize_documents, resolve_tokenizer_path
from roadlens.llm.toxicity import fit_severity, score_toxicity
from roadlens.session import new_scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
# The target of importance resampling is a sample of at most this many documents labelled good.
MAX_TARGET_DOCS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def importance_selection(
    spark: SparkSession, folder: str, max_target_docs: int = MAX_TARGET_DOCS
) -> DataFrame:
    """Resample the corpus towards the documents labelled good, using the fraction of good labels as the sample rate."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    is_good = col("quality") > 0
    good_fraction = labels.agg(coalesce(avg(is_good.cast("int")), lit(1.0))).first()[0]
    target = sample_labelled_documents(
        docs, labels.filter(is_good), "quality", max_target_docs
    )
    return importance_resample(docs, target, round(good_fraction * docs.count()))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence assignment of each document chunk, with a checksum in place of its token ids."""
    chunks = tokenize_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILENAME),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into as few training sequences as possible."""
    return packing_plan(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against quality rules whose false-rejection rate is certified for its language."""
    results = filter_by_rules(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """List the license notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "license", "license_matches"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the lines that are within edit distance 1 of an earlier line in the corpus."""
    deduplicated = dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed_lines", size("removed_lines"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read them back and return the record metadata."""
    pages = read_table(spark, folder, "pages")
    archive_path = new_scratch_path(spark)
    warc.write_archives(
        pages.select("page_id", "url", col("html").cast("binary").alias("payload")),
        archive_path,
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_path).drop("payload")
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the long lines and passages that occur earlier in the corpus, and report their offsets."""
    return dedup_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate every document's severity from 0 (harmless) to 3, with a model fitted to the labelled documents."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, fit_severity(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id", "expected_severity", "severity_grade", "toxic_probability", "toxic"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report which benchmark items each document contains, and where."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    similarity = coalesce(array_max("leaks.similarity"), lit(0.0))
    return contamination.select(
        "doc_id", "contaminated", similarity.alias("similarity"), "leaks"
    )
