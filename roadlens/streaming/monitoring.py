"""Streaming jobs that monitor the health of API calls."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    minute,
    struct,
    when,
)

from roadlens import schemas
from roadlens.functions.dates import hour_start, seconds_interval
from roadlens.operators.rows import union_all
from roadlens.schemas import Schema
from roadlens.sources import case_details
from roadlens.sources.case_details import PAUSE_SECONDS
from roadlens.sources.responses import FETCH_ORDER, Responses, call_count_aggregates
from roadlens.streaming.runtime import UpsertJob, event_time, deduplicate_by_key

# Must be at least 60 so that calls in the same minute always belong to the same session.
SESSION_GAP_SECONDS = 60


def hourly_health(*feeds: DataFrame) -> DataFrame:
    """Count calls by source, clock hour and outcome without reading payloads."""
    calls_df = union_all(
        feed.withColumn("source", lit(name))
        for name, feed in Responses(*feeds)._asdict().items()
    )
    hour = hour_start(col("fetched_at")).alias("hour_start")
    return (
        deduplicate_by_key(calls_df, "source", "response_id")
        .groupBy("source", hour)
        .agg(*call_count_aggregates())
    )


def lookup_status(responses: DataFrame) -> DataFrame:
    """Classify each lookup as ``resolved``, ``unreleased`` or ``failing`` based on all its attempts."""
    attempts_df = case_details.decode(responses).select(
        *case_details.REQUEST,
        *FETCH_ORDER,
        *event_time(responses),
        col("reason").isNull().alias("succeeded"),
        case_details.is_unreleased().alias("unreleased"),
    )
    last_was_unreleased = max_by("unreleased", struct(*FETCH_ORDER))
    state = (
        when(bool_or("succeeded"), "resolved")
        .when(last_was_unreleased, "unreleased")
        .otherwise("failing")
    )
    return (
        deduplicate_by_key(attempts_df, "response_id")
        .groupBy(*case_details.REQUEST)
        .agg(
            state.alias("lookup_state"),
            count("*").alias("attempts"),
            F.min("fetched_at").alias("first_at"),
            F.min(when(col("succeeded"), col("fetched_at"))).alias("resolved_at"),
        )
    )


def lookup_bursts(responses: DataFrame) -> DataFrame:
    """Aggregate lookups by site and clock minute: first and last timestamp, call count and rate limit violations.

    ``hasty_calls`` counts calls made less than ``PAUSE_SECONDS`` after the previous one. Each minute is split
    into slots of that length, so every call after a slot's first is a violation, and the first depends only on
    the previous slot's last call. State is thus two timestamps per slot, regardless of volume or arrival order.
    """
    calls_df = deduplicate_by_key(responses, "response_id")
    slots = range(60 // PAUSE_SECONDS)
    slot_bounds = [
        expr(f"{agg_func}(if(slot = {slot}, fetched_at, NULL)) AS {bound}_{slot}")
        for slot in slots
        for agg_func, bound in (("min", "first"), ("max", "last"))
    ]
    within_limit = ["first_0 IS NOT NULL"] + [
        f"coalesce(first_{slot} - last_{slot - 1} >= INTERVAL {PAUSE_SECONDS} SECONDS, first_{slot} IS NOT NULL)"
        for slot in slots[1:]
    ]
    return (
        calls_df.withColumn("slot", expr(f"second(fetched_at) div {PAUSE_SECONDS}"))
        .groupBy(
            "site_id",
            hour_start(col("fetched_at")).alias("hour_start"),
            minute("fetched_at").alias("minute"),
        )
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("calls"),
            *slot_bounds,
        )
        .withColumn(
            "hasty_calls",
            expr(
                "calls - "
                + " - ".join(f"int({condition})" for condition in within_limit)
            ),
        )
    )


def sessionize_bursts(bursts_df: DataFrame) -> DataFrame:
    """Merge stored ``lookup_bursts`` rows at most ``SESSION_GAP_SECONDS`` apart into sessions.

    Sessionizing at read time lets a late-arriving call merge two sessions without retracting any stored
    row. Bursts are first merged within each day. Only sessions near midnight, at most two per day, are
    then merged across days for each site.
    """
    day = col("first_at").cast("date")
    max_gap = seconds_interval(SESSION_GAP_SECONDS)
    is_within_day = (col("first_at") - max_gap).cast("date") == (
        col("last_at") + max_gap
    ).cast("date")
    return _merge_adjacent_bursts(
        _merge_adjacent_bursts(bursts_df, day), when(is_within_day, day)
    )


def _merge_adjacent_bursts(bursts_df: DataFrame, partition_key: Column) -> DataFrame:
    """Merge non-overlapping bursts at most ``SESSION_GAP_SECONDS`` apart, per site and ``partition_key``."""
    window = Window.partitionBy("site_id", "part").orderBy("first_at")
    is_same_session = col("gap") <= seconds_interval(SESSION_GAP_SECONDS)
    violates_rate_limit = col("gap") < seconds_interval(PAUSE_SECONDS)
    return (
        bursts_df.withColumn("part", partition_key)
        .withColumn("gap", col("first_at") - lag("last_at").over(window))
        .withColumn(
            "session_start",
            F.max(when(is_same_session, None).otherwise(col("first_at"))).over(window),
        )
        .groupBy("site_id", "part", col("session_start").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("calls").alias("calls"),
            (F.sum("hasty_calls") + count_if(violates_rate_limit)).alias("hasty_calls"),
        )
        .drop("part")
    )


HOURLY_HEALTH_JOB = UpsertJob(
    [schema.only(*FETCH_ORDER, "status") for schema in schemas.RESPONSE_TABLES],
    hourly_health,
    Schema(
        "hourly_health",
        {
            "source": "string",
            "hour_start": "timestamp_ntz",
            **dict.fromkeys(
                ("calls", "ok_calls", "throttled", "timeouts", "other_errors"), "bigint"
            ),
        },
        key=("source", "hour_start"),
    ),
)

LOOKUP_STATUS_JOB = UpsertJob(
    [schemas.DETAIL_RESPONSES],
    lookup_status,
    Schema(
        "lookup_status",
        {
            "site_id": "bigint",
            "case_year": "bigint",
            "state_case": "string",
            "lookup_state": "string",
            "attempts": "bigint",
            "first_at": "timestamp_ntz",
            "resolved_at": "timestamp_ntz",
        },
        key=("site_id", "case_year", "state_case"),
    ),
)

LOOKUP_BURSTS_JOB = UpsertJob(
    [schemas.DETAIL_RESPONSES.only("site_id", *FETCH_ORDER)],
    lookup_bursts,
    Schema(
        "lookup_bursts",
        {
            "site_id": "bigint",
            "hour_start": "timestamp_ntz",
            "minute": "int",
            "first_at": "timestamp_ntz",
            "last_at": "timestamp_ntz",
            "calls": "bigint",
            "hasty_calls": "bigint",
        },
        key=("site_id", "hour_start", "minute"),
    ),
)
