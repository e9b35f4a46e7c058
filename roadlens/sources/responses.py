"""Decoding and validation helpers shared by the four API sources.

A *decoded* DataFrame is a response table with three added columns: ``payload`` (the parsed response),
``reason`` (the rejection reason, null for usable responses) and ``message`` (the API's error message).
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from roadlens.operators.rows import last_per_key
from roadlens.schemas import Schema

# Responses can arrive late and out of order, so recency must be determined by these columns.
FETCH_ORDER = ["fetched_at", "response_id"]

REJECTS = Schema(
    "response_rejects",
    {
        "source": "string",
        "response_id": "bigint",
        "status": "int",
        "reason": "string",
        "message": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    key=("source", "response_id"),
)


class Responses(NamedTuple):
    """The response table of each source."""

    weather: DataFrame
    crash: DataFrame
    detail: DataFrame
    sensor: DataFrame


def decode_and_validate(
    responses: DataFrame,
    payload: Column,
    reject_rules: Mapping[str, Column],
    message: Column | None = None,
) -> DataFrame:
    """Decode responses and tag each with the first matching rejection reason, if any.

    ``reject_rules`` maps source-specific reasons to conditions on the ``payload`` column. These are
    evaluated after the checks common to all sources.
    """
    status = col("status")
    reason = (
        when(status.isNull(), "no_response")
        .when(status != 200, "http_status")
        .when(col("payload").isNull(), "bad_payload")
    )
    for name, condition in reject_rules.items():
        reason = reason.when(condition, name)
    # The single-element explode blocks predicate pushdown, which would re-parse the body for every reference.
    parsed_df = responses.select(
        "*", explode(array(when(status == 200, payload))).alias("payload")
    )
    return parsed_df.withColumns(
        {"reason": reason, "message": lit(message).cast("string")}
    )


def filter_usable(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.filter(col("reason").isNull()).drop("body", "reason", "message")


def deduplicate_usable(decoded_df: DataFrame) -> DataFrame:
    """Return the usable responses, deduplicated by ``response_id``."""
    return filter_usable(decoded_df).dropDuplicates(["response_id"])


def get_rejects(decoded_df: DataFrame, source: str) -> DataFrame:
    """Return the rejected responses, deduplicated and projected to the quarantine table schema."""
    rejects = decoded_df.filter(col("reason").isNotNull()).withColumn(
        "source", lit(source)
    )
    # Streaming keeps only the ID in state. Batch compares full rows to distinguish corrupt files, which have no ID.
    return rejects.select(*REJECTS.columns).dropDuplicates(
        ["response_id"] if decoded_df.isStreaming else None
    )


def get_latest_usable(decoded_df: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """Return the latest usable response for each request, ignoring any later failures."""
    return last_per_key(filter_usable(decoded_df), request_key, FETCH_ORDER)


def get_complete_entities(
    decoded_df: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Return the entity IDs (first column of ``request_key``) whose requests all have a usable response."""
    id_column = request_key[0]
    requests = decoded_df.groupBy(*request_key).agg(
        bool_or(col("reason").isNull()).alias("answered")
    )
    return (
        requests.groupBy(id_column)
        .agg(bool_and("answered").alias("complete"))
        .filter("complete")
        .select(id_column)
    )


def select_latest_and_rejected(
    decoded_df: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Return the latest usable response for each request, plus all rejected responses.

    The result is still a decoded DataFrame. Materializing it lets a job load rows, quarantine rejects
    and check completeness while parsing each body only once.
    """
    is_rejected = col("reason").isNotNull()
    pruned_df = decoded_df.withColumns(
        {
            "_reject_id": when(is_rejected, col("response_id")),
            "body": when(is_rejected, col("body")),
            "payload": when(~is_rejected, col("payload")),
        }
    )
    return last_per_key(pruned_df, [*request_key, "_reject_id"], FETCH_ORDER).drop(
        "_reject_id"
    )


def call_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count API calls by HTTP outcome. The four outcomes sum to ``calls``."""
    status = col("status")
    return [
        count("*").alias("calls"),
        count_if(status == 200).alias("ok_calls"),
        count_if(status == 429).alias("throttled"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(~status.isin(200, 429)).alias("other_errors"),
    ]
