"""Daily crash rates by weather and ozone conditions.

Inputs are built by ``roadlens.analytics.facts``: ``site_days`` holds site-days with crash totals,
``readings`` has one row per sensor and day, and ``dated_crashes`` holds crashes joined to their dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    lit,
    to_date,
    try_divide,
    weekday,
    when,
)

from roadlens.analytics.facts import (
    CRASH_AGGREGATES,
    SENSOR_DAY_KEY,
    aggregate_daily_crashes,
    crash_rate_aggs,
    crash_severity_aggs,
    mean_per_crash,
    with_site_columns,
)
from roadlens.functions import bands
from roadlens.functions.dates import year_month
from roadlens.operators.joins import lookup_join, prevent_broadcast
from roadlens.operators.ranks import with_cumulative_weight
from roadlens.operators.rows import union_all


def _rollup_rate_aggs() -> list[Column]:
    """Return the equivalent of ``crash_rate_aggs`` for pre-aggregated rows, where either count may be null."""
    crash_count = coalesce(F.sum("crash_count"), lit(0))
    return [
        F.sum("days").alias("days"),
        crash_count.alias("crash_count"),
        (crash_count / F.sum("days")).alias("crashes_per_day"),
    ]


def _is_wet() -> Column:
    return (col("precip_sum") > 0).alias("is_wet")


def compute_rates_by_precipitation(site_days: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute crash rates by precipitation bucket at the ``site``, ``state`` and ``all`` levels."""
    per_site = site_days.groupBy(
        "site_id", bands.PRECIPITATION_BUCKETS.of("precip_sum").alias("bucket")
    ).agg(*crash_rate_aggs(), count_if(col("crash_count") > 0).alias("crash_days"))
    grouping_sets = [
        ["bucket", "state_code", "site_id"],
        ["bucket", "state_code"],
        ["bucket"],
    ]
    level = (
        when(grouping("site_id") == 0, "site")
        .when(grouping("state_code") == 0, "state")
        .otherwise("all")
    )
    return (
        with_site_columns(per_site, sites, "state_code")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            *_rollup_rate_aggs(),
            F.sum("crash_days").alias("crash_days")
        )
        .select(
            "level",
            "state_code",
            "site_id",
            "bucket",
            "days",
            "crash_count",
            "crashes_per_day",
            "crash_days",
        )
    )


def compute_rates_by_hazard(site_days: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute crash rates, severity and the ratio to the dry-day rate by state and hazard.

    The hazard is one of ``snow``, ``rain``, ``dry`` or ``unknown``.
    """
    snow = col("snowfall_sum")
    rain = col("rain_sum")
    hazard = (
        when(snow > 0, "snow")
        .when(rain > 0, "rain")
        .when((snow == 0) & (rain == 0), "dry")
        .otherwise("unknown")
    )
    per_site = site_days.groupBy("site_id", hazard.alias("hazard")).agg(
        count("*").alias("days"),
        *(F.sum(column).alias(column) for column in CRASH_AGGREGATES)
    )
    per_state = (
        with_site_columns(per_site, sites, "state_code")
        .groupBy("state_code", "hazard")
        .agg(*_rollup_rate_aggs(), *crash_severity_aggs())
    )
    dry_rate = F.max(when(col("hazard") == "dry", col("crashes_per_day"))).over(
        Window.partitionBy("state_code")
    )
    return per_state.withColumn("ratio_to_dry", try_divide("crashes_per_day", dry_rate))


def compute_rates_by_temperature(
    site_days: DataFrame, band_width: int = 10
) -> DataFrame:
    """Compute crash rates and severity by daily minimum temperature band, for wet and dry days."""
    return (
        site_days.filter(col("temp_min_f").isNotNull() & (col("precip_sum") >= 0))
        .groupBy(
            bands.bucket_lower_bound(col("temp_min_f"), band_width).alias(
                "band_from_f"
            ),
            _is_wet(),
        )
        .agg(*crash_rate_aggs(), *crash_severity_aggs())
    )


def _join_daily_crashes_to_ozone(
    sites: DataFrame, readings: DataFrame, dated_crashes: DataFrame
) -> DataFrame:
    daily_crashes = aggregate_daily_crashes(dated_crashes).join(
        sites.select("site_id", "sensor_id"), "site_id"
    )
    return lookup_join(daily_crashes, prevent_broadcast(readings), SENSOR_DAY_KEY)


def compute_rates_by_ozone(
    sites: DataFrame, readings: DataFrame, dated_crashes: DataFrame
) -> DataFrame:
    """Compute crash rates and mean fatalities by site and ozone bucket, over days with a sensor reading.

    Days are counted per sensor before joining to sites, so only the counts fan out when sites share a sensor.
    """
    bucketed_readings = readings.withColumn(
        "bucket", bands.OZONE_BUCKETS.of("ozone_ppm")
    )
    exposure = (
        bucketed_readings.groupBy("sensor_id", "bucket")
        .agg(count("*").alias("days"))
        .join(sites, "sensor_id")
    )
    return (
        union_all(
            [
                exposure.select("site_id", "bucket", "days"),
                _join_daily_crashes_to_ozone(sites, bucketed_readings, dated_crashes),
            ]
        )
        .groupBy("site_id", "bucket")
        .agg(*_rollup_rate_aggs(), mean_per_crash("fatals").alias("avg_fatals"))
    )


def compute_rates_by_ozone_decile(
    sites: DataFrame, readings: DataFrame, dated_crashes: DataFrame
) -> DataFrame:
    """Compute crash rates by exact ozone decile of site-days. Ties share a decile, so sizes may differ.

    Each reading is weighted by the number of sites using its sensor. Only distinct values are ranked.
    """
    sites_per_sensor = sites.groupBy("sensor_id").agg(count("*").alias("days"))
    exposure = readings.join(sites_per_sensor, "sensor_id").select("ozone_ppm", "days")
    crashes = _join_daily_crashes_to_ozone(sites, readings, dated_crashes).select(
        "ozone_ppm", "crash_count"
    )
    per_value = (
        union_all([exposure, crashes])
        .groupBy("ozone_ppm")
        .agg(*_rollup_rate_aggs()[:2])
    )
    return (
        with_cumulative_weight(per_value, ["ozone_ppm"], col("days"))
        .groupBy(expr("int(1 + 10 * weight_before div weight_total)").alias("decile"))
        .agg(
            F.min("ozone_ppm").alias("min_ozone"),
            F.max("ozone_ppm").alias("max_ozone"),
            *_rollup_rate_aggs()
        )
    )


def compute_rates_by_ozone_and_wetness(site_days: DataFrame) -> DataFrame:
    """Compare observed and expected crashes by ozone bucket on wet and dry days. ``site_days`` must include ozone.

    Expected counts use each site's own mean daily rate, which controls for the mix of high- and
    low-volume sites in a bucket.
    """
    per_site = (
        site_days.filter(col("ozone_ppm").isNotNull() & (col("precip_sum") >= 0))
        .groupBy(
            "site_id",
            bands.OZONE_BUCKETS.of("ozone_ppm").alias("ozone_bucket"),
            _is_wet(),
        )
        .agg(*crash_rate_aggs())
    )
    site_window = Window.partitionBy("site_id")
    return (
        per_site.withColumn(
            "expected",
            F.sum("crash_count").over(site_window)
            / F.sum("days").over(site_window)
            * col("days"),
        )
        .groupBy("ozone_bucket", "is_wet")
        .agg(*_rollup_rate_aggs()[:2], F.sum("expected").alias("expected_count"))
        .withColumn("ratio", try_divide("crash_count", "expected_count"))
    )


def wet_day_rate_ratio(site_days: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each state's Mantel-Haenszel wet-to-dry crash rate ratio and the standard error of its logarithm.

    Days are stratified by site, month and weekday to control for location, seasonality and
    weekly traffic patterns.
    """
    strata = (
        site_days.filter(col("precip_sum") >= 0)
        .groupBy("site_id", year_month("date"), weekday(to_date("date")))
        .agg(
            expr("count_if(precip_sum > 0)").alias("wet_days"),
            expr("count_if(precip_sum = 0)").alias("dry_days"),
            expr("sum(if(precip_sum > 0, crash_count, 0))").alias("wet_crashes"),
            expr("sum(if(precip_sum = 0, crash_count, 0))").alias("dry_crashes"),
        )
        .filter("wet_days > 0 AND dry_days > 0")
    )
    terms = {
        "strata": "1",
        "wet_crashes": "wet_crashes",
        "dry_crashes": "dry_crashes",
        "wet_weight": "wet_crashes * dry_days / (wet_days + dry_days)",
        "dry_weight": "dry_crashes * wet_days / (wet_days + dry_days)",
        "spread": "(wet_crashes + dry_crashes) * wet_days * dry_days / pow(wet_days + dry_days, 2)",
    }
    per_site = strata.groupBy("site_id").agg(
        *(F.sum(expr(term)).alias(name) for name, term in terms.items())
    )
    return (
        with_site_columns(per_site, sites, "state_code")
        .groupBy("state_code")
        .agg(*(F.sum(name).alias(name) for name in terms))
        .selectExpr(
            "state_code",
            "strata",
            "wet_crashes",
            "dry_crashes",
            "try_divide(wet_weight, dry_weight) AS rate_ratio",
            "sqrt(try_divide(spread, wet_weight * dry_weight)) AS log_std_error",
        )
    )
