"""I/O for payloads stored as JSON files in a landing directory instead of a response table.

Both readers return the columns the decoders need. Only successful calls are saved, so ``status`` is always 200.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, convert_timezone, lit, regexp_extract

_ENVELOPE_SCHEMA = (
    "response_id bigint, site_id bigint, fetched_at timestamp_ntz, body string"
)
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_FILE_NAME_PATTERN = r"\A(-?[0-9]+)_(-?[0-9]+)\.json\z"


def write_envelopes(responses: DataFrame, landing_dir: str) -> None:
    """Write each distinct, non-empty HTTP 200 response as a JSON Lines envelope around its raw body.

    JSON Lines files are splittable and hold many payloads each, which avoids the small files problem
    of writing one file per payload.
    """
    successful_df = responses.filter((col("status") == 200) & (col("body") != ""))
    envelopes = successful_df.select(
        "response_id", "site_id", "fetched_at", "body"
    ).distinct()
    envelopes.write.option("timestampNTZFormat", _TIMESTAMP_FORMAT).json(landing_dir)


def read_envelopes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the output of ``write_envelopes``. A corrupt record is returned as a ``body`` that fails to decode."""
    reader = spark.read.schema(f"{_ENVELOPE_SCHEMA}, damaged string").options(
        columnNameOfCorruptRecord="damaged", timestampNTZFormat=_TIMESTAMP_FORMAT
    )
    return (
        reader.json(landing_dir)
        .withColumns({"body": coalesce("damaged", "body"), "status": lit(200)})
        .drop("damaged")
    )


def read_payload_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read response bodies stored one per file as ``SITEID_RESPONSEID.json``."""
    file_name = col("_metadata.file_name")
    modified_at = convert_timezone(
        None, lit("UTC"), col("_metadata.file_modification_time")
    )
    return spark.read.text(
        landing_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    ).select(
        regexp_extract(file_name, _FILE_NAME_PATTERN, 2)
        .try_cast("bigint")
        .alias("response_id"),
        regexp_extract(file_name, _FILE_NAME_PATTERN, 1)
        .try_cast("bigint")
        .alias("site_id"),
        modified_at.alias("fetched_at"),
        col("value").alias("body"),
        lit(200).alias("status"),
    )
