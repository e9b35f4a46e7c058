"""Streaming jobs that incrementally update weather, crash dates and their summaries.

Each result is an aggregate that doesn't depend on the order or batching of its input.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    size,
    struct,
    substring,
    when,
)

from roadlens import schemas
from roadlens.analytics.facts import aggregate_site_days
from roadlens.functions import bands
from roadlens.functions.dates import case_date, seconds_interval, year_month
from roadlens.operators.rows import all_not_null, last_per_key
from roadlens.schemas import SITE_DAY_KEY, Schema
from roadlens.sources import case_details, crash_lists, sensor_pages, weather
from roadlens.sources.responses import FETCH_ORDER, REJECTS, get_rejects, filter_usable
from roadlens.sources.warehouse import Warehouse
from roadlens.streaming.runtime import (
    EVENT_TIME,
    AppendJob,
    UpsertJob,
    event_time,
    deduplicate_by_key,
)

MAX_WAIT_SECONDS = 24 * 60 * 60


def current_weather(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched weather for each site and day, regardless of arrival order."""
    daily_df = weather.days(
        filter_usable(weather.decode(responses)), *FETCH_ORDER, "position"
    )
    return last_per_key(
        daily_df.filter(col("date").isNotNull()),
        SITE_DAY_KEY,
        [*FETCH_ORDER, "position"],
    )


def weather_rejects(responses: DataFrame) -> DataFrame:
    return get_rejects(weather.decode(responses), weather.SOURCE)


def case_cache(responses: DataFrame) -> DataFrame:
    """Return each case's first successful lookup. A late-arriving row with an earlier fetch time replaces it."""
    return case_details.get_first_lookup_per_case(
        case_details.extract_case_dates(case_details.decode(responses))
    )


def monthly_high_ozone(responses: DataFrame) -> DataFrame:
    """Compute the reading count, high-ozone days and peak per sensor and month; ``days`` may drop back to 0.

    A revised reading can lower a count or peak, so state holds the latest report for each day instead of
    running aggregates: one row per sensor and month, with 31 daily values.
    """
    readings_df = sensor_pages.explode_readings(
        filter_usable(sensor_pages.decode(responses)), *FETCH_ORDER, "position"
    )
    ozone_ppm = when(sensor_pages.is_ozone_in_ppm(), col("mean_values"))
    reports_df = readings_df.filter(col("datetime").isNotNull()).select(
        "sensor_id",
        year_month("datetime").alias("year_month"),
        substring("datetime", 9, 2).try_cast("int").alias("day"),
        struct(*FETCH_ORDER, "position", ozone_ppm.alias("reading")).alias("report"),
    )
    daily_readings_sql = ", ".join(
        f"max(report) FILTER (WHERE day = {day}).reading" for day in range(1, 32)
    )
    return (
        reports_df.groupBy("sensor_id", "year_month")
        .agg(expr(f"array_compact(array({daily_readings_sql}))").alias("readings"))
        .selectExpr(
            "sensor_id",
            "year_month",
            "size(readings) AS days",
            f"size(filter(readings, ppm -> ppm >= {bands.HIGH_OZONE_PPM}D)) AS high_days",
            "array_max(readings) AS peak_ozone",
        )
    )


def crashes_by_precipitation(responses: DataFrame, day_buckets: DataFrame) -> DataFrame:
    """Count crashes with a resolved date, and distinct crash days, by site and precipitation bucket."""
    crash_key = [*case_details.REQUEST, "date"]
    crashes_df = (
        case_details.extract_case_dates(case_details.decode(responses))
        .withColumn("date", case_date())
        .select(*crash_key)
    )
    return (
        crashes_df.join(day_buckets, SITE_DAY_KEY)
        .dropDuplicates(crash_key)
        .groupBy("site_id", "bucket")
        .agg(
            count("*").alias("crash_count"),
            size(collect_set("date")).alias("crash_days"),
        )
    )


def answered_listings(
    crash_responses: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """Join each crash list to the successful lookups of its cases made within the next 24 hours.

    The listing week is part of the join key, so a repeatedly listed case is compared only with lookups
    from around that week. A lookup on the first day of a week is also replicated to the previous week.
    """
    case_key = ["state_case", "year"]
    week_sql = "unix_date(to_date(fetched_at) - {}) div 7".format
    lists_df = filter_usable(crash_lists.decode(crash_responses, case_key))
    cases_df = crash_lists.parse_records(
        lists_df, *FETCH_ORDER, *event_time(lists_df), columns=case_key
    ).filter(all_not_null(case_key))
    listings_df = deduplicate_by_key(
        cases_df, "response_id", *case_key
    ).withColumnRenamed("year", "case_year")
    listings_df = listings_df.withColumn("week", expr(week_sql(0)))
    case_dates_df = case_details.extract_case_dates(
        case_details.decode(detail_responses), *event_time(detail_responses)
    )
    candidate_weeks = expr(f"sequence({week_sql(1)}, {week_sql(0)})")
    lookups_df = deduplicate_by_key(case_dates_df, "response_id").withColumn(
        "week", explode(candidate_weeks)
    )

    wait_time = expr("answered.fetched_at - listed.fetched_at")
    join_conditions = [
        expr(f"listed.{column} = answered.{column}")
        for column in (*case_details.REQUEST, "week")
    ]
    join_conditions.append(
        wait_time.between(seconds_interval(0), seconds_interval(MAX_WAIT_SECONDS))
    )
    if event_time(listings_df):
        # Spark needs an event-time range condition to evict join state; this one is wide enough for any time zone.
        join_conditions.append(expr(f"answered.{EVENT_TIME} >= listed.{EVENT_TIME}"))
        join_conditions.append(
            expr(f"answered.{EVENT_TIME} <= listed.{EVENT_TIME} + INTERVAL 2 DAYS")
        )
    return (
        listings_df.alias("listed")
        .join(lookups_df.alias("answered"), join_conditions)
        .select(
            col("listed.response_id").alias("crash_response_id"),
            col("answered.response_id").alias("detail_response_id"),
            *(f"answered.{column}" for column in case_details.REQUEST),
            case_date().alias("crash_date"),
            wait_time.cast("bigint").alias("wait_seconds"),
        )
    )


CURRENT_WEATHER_JOB = UpsertJob(
    [schemas.WEATHER_RESPONSES],
    current_weather,
    Schema(
        "current_weather",
        {**schemas.WEATHER.types, "response_id": "bigint"},
        schemas.WEATHER.key,
    ),
)

WEATHER_REJECTS_JOB = AppendJob(
    [schemas.WEATHER_RESPONSES],
    weather_rejects,
    Schema("current_weather_rejects", REJECTS.types, REJECTS.key),
)

CASE_CACHE_JOB = UpsertJob(
    [schemas.DETAIL_RESPONSES],
    case_cache,
    Schema("case_cache", schemas.CASE_SPECIFICS.types, schemas.CASE_SPECIFICS.key),
)

MONTHLY_HIGH_OZONE_JOB = UpsertJob(
    [schemas.SENSOR_RESPONSES],
    monthly_high_ozone,
    Schema(
        "monthly_high_ozone",
        {
            "sensor_id": "bigint",
            "year_month": "string",
            "days": "bigint",
            "high_days": "bigint",
            "peak_ozone": "double",
        },
        key=("sensor_id", "year_month"),
    ),
)

ANSWERED_LISTINGS_JOB = AppendJob(
    [schemas.CRASH_RESPONSES, schemas.DETAIL_RESPONSES],
    answered_listings,
    Schema(
        "answered_listings",
        {
            "crash_response_id": "bigint",
            "detail_response_id": "bigint",
            "site_id": "bigint",
            "state_case": "string",
            "case_year": "bigint",
            "crash_date": "string",
            "wait_seconds": "bigint",
        },
        key=("crash_response_id", "detail_response_id"),
    ),
)

CRASHES_BY_PRECIPITATION = Schema(
    "crashes_by_precipitation",
    {
        "site_id": "bigint",
        "bucket": "string",
        "crash_count": "bigint",
        "crash_days": "bigint",
    },
    key=("site_id", "bucket"),
)


def build_crashes_by_precipitation_job(
    weather_df: DataFrame, warehouse: Warehouse, num_partitions: int | None = None
) -> UpsertJob:
    """Build the job on a weather snapshot that is aggregated and bucketed once instead of in every micro-batch."""
    day_buckets_df = aggregate_site_days(weather_df).select(
        *SITE_DAY_KEY, bands.PRECIPITATION_BUCKETS.of("precip_sum").alias("bucket")
    )
    snapshot_df = warehouse.save_bucketed(
        "day_buckets", day_buckets_df, SITE_DAY_KEY, num_partitions
    )
    transform = partial(crashes_by_precipitation, day_buckets=snapshot_df)
    return UpsertJob([schemas.DETAIL_RESPONSES], transform, CRASHES_BY_PRECIPITATION)
