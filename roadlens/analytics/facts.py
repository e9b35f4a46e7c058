"""Cleaned fact tables shared by all analyses: site-days, dated crashes and ozone readings.

Analyses aggregate crashes to one row per site and day as early as possible. This bounds each site's row
count by the number of calendar days, so windows partitioned by site are safe from skew in crash volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    lit,
    try_divide,
    xxhash64,
)

from roadlens.functions.dates import case_date, is_real_day, month_index
from roadlens.operators.joins import lookup_join, prevent_broadcast
from roadlens.operators.rows import all_not_null, union_all
from roadlens.schemas import CASE_YEAR_KEY, SITE_DAY_KEY, WEATHER_MEASURES
from roadlens.sources.sensor_pages import is_ozone_in_ppm

SENSOR_DAY_KEY = ["sensor_id", "date"]
SEVERITY_COLUMNS = ("fatals", "vehicles")
# Daily crash aggregates. The non-null counts allow means to be computed downstream.
CRASH_AGGREGATES = {
    "crash_count": "count(state_case)",
    "fatals": "coalesce(sum(fatals), 0)",
    "vehicles": "coalesce(sum(vehicles), 0)",
    "fatals_known": "count(fatals)",
    "vehicles_known": "count(vehicles)",
}


def _max_measure_aggs() -> list[Column]:
    return [expr(f"max({measure}) AS {measure}") for measure in WEATHER_MEASURES]


def _crash_total_aggs() -> list[Column]:
    return [expr(f"{agg_sql} AS {name}") for name, agg_sql in CRASH_AGGREGATES.items()]


def aggregate_site_days(weather: DataFrame) -> DataFrame:
    """Aggregate weather to one row per site and day, taking the maximum of each measure."""
    return (
        weather.filter(col("date").isNotNull())
        .groupBy(*SITE_DAY_KEY)
        .agg(*_max_measure_aggs())
    )


def aggregate_sensor_days(ozone: DataFrame) -> DataFrame:
    """Return the maximum mean per sensor and day as ``ozone_ppm``, using only ozone readings in ppm."""
    readings = ozone.filter(
        is_ozone_in_ppm() & all_not_null(["datetime", "mean_values"])
    )
    return readings.groupBy("sensor_id", col("datetime").alias("date")).agg(
        F.max("mean_values").alias("ozone_ppm")
    )


def join_crash_dates(
    crashes: DataFrame,
    details: DataFrame,
    carried: Sequence[str] = SEVERITY_COLUMNS,
    few_copies: bool = False,
) -> DataFrame:
    """Join distinct crashes to distinct details, returning the join key, ``carried`` columns and ``date``.

    Rows match on case and year. The date is an unvalidated string, so it may be null or invalid. Other columns,
    such as long road names, are only needed for deduplication and are shuffled as a single hash.
    With ``few_copies``, deduplication reuses the join's shuffle instead of requiring a separate one.
    """
    other_columns = [
        column for column in crashes.columns if column not in (*CASE_YEAR_KEY, *carried)
    ]
    dedup_hash = xxhash64(lit(0), *other_columns, *map(isnull, other_columns)).alias(
        "rest"
    )
    crashes = crashes.select(*CASE_YEAR_KEY, *carried, dedup_hash)
    if few_copies:
        crashes, details = crashes.repartition(*CASE_YEAR_KEY), prevent_broadcast(
            details.repartition(*CASE_YEAR_KEY)
        )
    dates = details.distinct().select(*CASE_YEAR_KEY, case_date().alias("date"))
    return crashes.distinct().drop("rest").join(dates, CASE_YEAR_KEY)


def aggregate_daily_crashes(dated_crashes: DataFrame) -> DataFrame:
    """Compute ``CRASH_AGGREGATES`` for each site and date with at least one crash."""
    return dated_crashes.groupBy(*SITE_DAY_KEY).agg(*_crash_total_aggs())


def aggregate_monthly_crashes(dated_crashes: DataFrame) -> DataFrame:
    """Sum ``crash_count`` and ``fatals`` by site and ``month`` index, excluding invalid dates."""
    valid_days = aggregate_daily_crashes(dated_crashes).filter(is_real_day(col("date")))
    return valid_days.groupBy("site_id", month_index("date").alias("month")).agg(
        F.sum("crash_count").alias("crash_count"), F.sum("fatals").alias("fatals")
    )


def aggregate_site_days_with_crashes(
    weather: DataFrame, dated_crashes: DataFrame
) -> DataFrame:
    """Return the ``aggregate_site_days`` rows with ``CRASH_AGGREGATES``, which are 0 on days without crashes.

    A union followed by a single aggregation avoids the sorts and extra stage of a join.
    """
    weather_rows = weather.select(
        *SITE_DAY_KEY, *WEATHER_MEASURES, lit(True).alias("observed")
    )
    crash_rows = dated_crashes.select(*SITE_DAY_KEY, "state_case", "fatals", "vehicles")
    return (
        union_all([weather_rows, crash_rows])
        .groupBy(*SITE_DAY_KEY)
        .agg(
            *_max_measure_aggs(),
            *_crash_total_aggs(),
            bool_or("observed").alias("observed"),
        )
        .filter("observed AND date IS NOT NULL")
        .drop("observed")
    )


def with_site_columns(df: DataFrame, sites: DataFrame, *columns: str) -> DataFrame:
    """Left join the given columns from ``sites``. Unmatched sites get nulls."""
    return df.join(sites.select("site_id", *columns), "site_id", "left")


def with_ozone(
    site_days: DataFrame, sites: DataFrame, readings: DataFrame, *site_columns: str
) -> DataFrame:
    """Add ``ozone_ppm`` for each site's sensor from the ``aggregate_sensor_days`` output, or null if missing.

    Sites with a shared or null sensor have the same join key each day, so skewed partitions must stay splittable.
    """
    days_with_sensor = with_site_columns(site_days, sites, "sensor_id", *site_columns)
    return lookup_join(
        days_with_sensor, prevent_broadcast(readings), SENSOR_DAY_KEY, "left"
    ).drop("sensor_id")


def crash_rate_aggs() -> list[Column]:
    """Return aggregate expressions for ``days``, ``crash_count`` and ``crashes_per_day`` over site-days."""
    return [
        count("*").alias("days"),
        F.sum("crash_count").alias("crash_count"),
        (F.sum("crash_count") / count("*")).alias("crashes_per_day"),
    ]


def mean_per_crash(total_column: str) -> Column:
    """Compute the mean of a crash attribute from its daily totals and non-null counts."""
    return try_divide(
        F.sum(col(total_column).cast("double")), F.sum(f"{total_column}_known")
    )


def crash_severity_aggs() -> list[Column]:
    return [
        mean_per_crash("fatals").alias("avg_fatals"),
        mean_per_crash("vehicles").alias("avg_vehicles_involved"),
    ]
