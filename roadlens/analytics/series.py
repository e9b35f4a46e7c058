"""Time series analyses: lags, consecutive-day runs, rolling windows, trends and gaps.

Every window operates on one row per site or sensor and day or month, so partition size is bounded by
the date range rather than the number of crashes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from roadlens.analytics.facts import (
    SENSOR_DAY_KEY,
    aggregate_daily_crashes,
    aggregate_monthly_crashes,
    crash_rate_aggs,
    join_crash_dates,
    with_site_columns,
)
from roadlens.functions import bands
from roadlens.functions.dates import (
    epoch_day,
    format_epoch_day,
    is_real_day,
    format_month_index,
)
from roadlens.operators.joins import lookup_join
from roadlens.operators.rows import all_not_null, union_all
from roadlens.schemas import CASE_KEY, CASE_YEAR_KEY
from roadlens.session import materialize

FIRST_TREND_YEAR = 1900


def _ordered_window(*partition_columns: str, step: str = "day") -> WindowSpec:
    return Window.partitionBy(*partition_columns).orderBy(step)


def _with_day_number(df: DataFrame) -> DataFrame:
    return df.withColumn("day", epoch_day("date"))


def compute_lagged_rates(site_days: DataFrame, max_lag: int = 7) -> DataFrame:
    """Compute crash rates by precipitation bucket at lags of 0 to ``max_lag`` calendar days.

    Each lagged day is at most ``max_lag`` rows back within its site, so one window pass replaces a join per lag.
    """
    lag_columns = [
        lag(struct("day", "bucket"), offset).over(_ordered_window("site_id"))
        for offset in range(max_lag + 1)
    ]
    return (
        _with_day_number(site_days)
        .withColumn("bucket", bands.PRECIPITATION_BUCKETS.of("precip_sum"))
        .select("day", "crash_count", array(*lag_columns).alias("earlier"))
        .withColumn("earlier", explode("earlier"))
        .selectExpr("day - earlier.day AS lag_days", "earlier.bucket", "crash_count")
        .filter(col("lag_days") <= max_lag)
        .groupBy("lag_days", "bucket")
        .agg(*crash_rate_aggs())
    )


def compute_rates_after_dry_spell(site_days: DataFrame) -> DataFrame:
    """Compute wet-day crash rates by the number of immediately preceding consecutive dry days."""
    site_window = _ordered_window("site_id")
    follows_dry_day = (lag("day").over(site_window) == col("day") - 1) & (
        lag("precip_sum").over(site_window) == 0
    )
    return (
        _with_day_number(site_days)
        .withColumn("fresh_start", when(follows_dry_day, None).otherwise(col("day")))
        .withColumn(
            "dry_days",
            (col("day") - F.max("fresh_start").over(site_window)).cast("bigint"),
        )
        .filter(col("precip_sum") > 0)
        .groupBy("dry_days")
        .agg(*crash_rate_aggs(), avg("precip_sum").alias("avg_precip"))
    )


def compute_rolling_totals(
    site_days: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute day, crash and precipitation totals over trailing calendar-day windows for each site-day."""
    totals = []
    for window_size in window_sizes:
        window = _ordered_window("site_id").rangeBetween(1 - window_size, 0)
        totals += [
            count("*").over(window).alias(f"days_{window_size}"),
            F.sum("crash_count").over(window).alias(f"crashes_{window_size}"),
            F.sum("amount").over(window).alias(f"precip_{window_size}"),
        ]
    daily_amounts = _with_day_number(site_days).withColumn(
        "amount", expr("if(precip_sum > 0, precip_sum, 0D)")
    )
    return daily_amounts.select("site_id", "date", "crash_count", *totals)


def compute_monthly_trend(dated_crashes: DataFrame) -> DataFrame:
    """Compute monthly crashes, fatalities and the year-over-year change in crashes per site.

    Missing months between a site's first and last month are zero-filled.
    """
    site_window = _ordered_window("site_id", step="month")
    filled_months = (
        aggregate_monthly_crashes(dated_crashes)
        .filter(col("month") >= FIRST_TREND_YEAR * 12)
        .withColumn(
            "empty_after",
            coalesce(lead("month").over(site_window) - col("month") - 1, lit(0)),
        )
        .withColumn("later", explode(sequence(lit(0), "empty_after")))
        .selectExpr(
            "site_id",
            "month + later AS month",
            "if(later = 0, crash_count, 0) AS crash_count",
            "if(later = 0, fatals, 0) AS fatals",
        )
    )
    return filled_months.select(
        "site_id",
        format_month_index(col("month")).alias("year_month"),
        "crash_count",
        "fatals",
        lag("crash_count", 12).over(site_window).alias("prior_year_count"),
    ).withColumn(
        "relative_change",
        expr("try_divide(crash_count - prior_year_count, prior_year_count)"),
    )


def ozone_episodes(
    sites: DataFrame,
    readings: DataFrame,
    dated_crashes: DataFrame,
    threshold_ppm: float = bands.HIGH_OZONE_PPM,
) -> DataFrame:
    """Find runs of consecutive high-ozone days per site and count the crashes in each run.

    Runs are computed once per sensor, then joined to the sites that share it.
    """
    # Gaps and islands: the day number minus the row number is constant within a run of consecutive days.
    run_id = col("day") - row_number().over(_ordered_window("sensor_id"))
    high_ozone_days = _with_day_number(
        readings.filter(col("ozone_ppm") >= threshold_ppm)
    ).withColumn("run", run_id)
    episodes = high_ozone_days.groupBy("sensor_id", "run").agg(
        format_epoch_day(F.min("day")).alias("start_date"),
        format_epoch_day(F.max("day")).alias("end_date"),
        count("*").alias("days"),
        F.max("ozone_ppm").alias("peak_ozone"),
    )
    site_sensors = sites.select("site_id", "sensor_id")
    episode_crashes = (
        aggregate_daily_crashes(dated_crashes)
        .join(site_sensors, "site_id")
        .join(high_ozone_days, SENSOR_DAY_KEY)
        .groupBy("site_id", "run")
        .agg(F.sum("crash_count").alias("crashes"))
    )
    return (
        lookup_join(site_sensors, episodes, ["sensor_id"])
        .join(episode_crashes, ["site_id", "run"], "left")
        .selectExpr(
            "site_id",
            "start_date",
            "end_date",
            "days",
            "peak_ozone",
            "coalesce(crashes, 0) AS crash_count",
        )
    )


def join_ozone_asof(
    sites: DataFrame, readings: DataFrame, crashes: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the site's latest ozone reading and its age as of each case's valid date, with no lookback limit.

    The as-of lookup runs over distinct sensor-days rather than individual crashes, and the result
    is then equi-joined back to the crashes.
    """
    dated_crashes = join_crash_dates(
        crashes.select(*CASE_YEAR_KEY), details, carried=[]
    ).filter(is_real_day(col("date")))
    cases = materialize(
        with_site_columns(dated_crashes.drop("year"), sites, "sensor_id")
    )
    lookup_keys = cases.filter(col("sensor_id").isNotNull()).select(*SENSOR_DAY_KEY)
    sensor_days = (
        union_all([readings, lookup_keys])
        .groupBy(*SENSOR_DAY_KEY)
        .agg(F.max("ozone_ppm").alias("ozone_ppm"))
    )

    asof_window = _ordered_window("sensor_id", step="date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    reading_date = when(col("ozone_ppm").isNotNull(), col("date"))
    asof_readings = sensor_days.select(
        *SENSOR_DAY_KEY,
        last(reading_date, ignorenulls=True).over(asof_window).alias("reading_date"),
        last("ozone_ppm", ignorenulls=True).over(asof_window).alias("ozone_ppm"),
    )
    return cases.join(asof_readings, SENSOR_DAY_KEY, "left").select(
        *CASE_KEY,
        "date",
        "reading_date",
        "ozone_ppm",
        datediff("date", "reading_date").alias("age_days"),
    )


def fill_ozone_gaps(readings: DataFrame) -> DataFrame:
    """Return daily ozone from each sensor's first reading to its last, linearly interpolating missing days."""
    sensor_window = _ordered_window("sensor_id")
    intervals = (
        _with_day_number(readings)
        .withColumn("level", greatest("ozone_ppm", lit(0.0)))
        .withColumns(
            {
                "span": coalesce(lead("day").over(sensor_window) - col("day"), lit(1)),
                "next_level": lead("level").over(sensor_window),
            }
        )
    )
    return intervals.withColumn(
        "later", explode(sequence(lit(0), col("span") - 1))
    ).select(
        "sensor_id",
        format_epoch_day(col("day") + col("later")).alias("datetime"),
        expr("if(later = 0, level, level + (next_level - level) * later / span)").alias(
            "ozone_ppm"
        ),
        expr("if(later = 0, 0, span - 1)").alias("gap_days"),
    )


def series_gaps(weather: DataFrame, ozone: DataFrame) -> DataFrame:
    """Find runs of missing days between two observed days for each site or sensor."""

    def select_observed_days(
        series_name: str, df: DataFrame, id_column: str, date_column: str, measure: str
    ) -> DataFrame:
        return df.filter(all_not_null([date_column, measure])).select(
            lit(series_name).alias("series"),
            col(id_column).alias("owner_id"),
            epoch_day(date_column).alias("day"),
        )

    observed_days = select_observed_days(
        "weather", weather, "site_id", "date", "precip_sum"
    ).unionByName(
        select_observed_days("ozone", ozone, "sensor_id", "datetime", "mean_values")
    )
    return (
        observed_days.distinct()
        .withColumn(
            "missing_days",
            lead("day").over(_ordered_window("series", "owner_id")) - col("day") - 1,
        )
        .filter(col("missing_days") > 0)
        .select(
            "series",
            "owner_id",
            format_epoch_day(col("day") + 1).alias("gap_start"),
            format_epoch_day(col("day") + col("missing_days")).alias("gap_end"),
            "missing_days",
        )
    )
