"""Time series queries over crashes, weather and ozone."""

from pyspark.sql import DataFrame, SparkSession

from roadlens.analytics import facts, series
from roadlens.queries import definitions as sql
from roadlens.queries.inputs import load_dated_crashes, load_weather_days
from roadlens.sources.dataset import Dataset


def lagged_precip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily crash rates by precipitation bucket at lags of 0 to 7 days."""
    return series.compute_lagged_rates(load_weather_days(Dataset(spark, data_dir)))


LAGGED_PRECIP_RATES_SQL = f"""
WITH {sql.WEATHER_DAYS_CTE},
later AS (SELECT site_id, date::DATE AS day, n, unnest(range(8))::INT AS lag_days FROM days)
SELECT lag_days, {sql.PRECIP_BUCKET} AS bucket, {sql.CRASH_RATE_AGGREGATES}
FROM later JOIN site_days ON site_days.site_id = later.site_id AND date::DATE = day - lag_days GROUP BY 1, 2"""


def rain_after_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crash rates on wet days, grouped by the length of the preceding dry spell."""
    return series.compute_rates_after_dry_spell(
        load_weather_days(Dataset(spark, data_dir))
    )


RAIN_AFTER_DRY_SPELL_SQL = f"""
WITH RECURSIVE {sql.WEATHER_DAYS_CTE},
walk AS (
    SELECT site_id, date::DATE AS day, n, precip_sum, 0 AS steps FROM days WHERE precip_sum > 0
    UNION ALL
    SELECT walk.* REPLACE (steps + 1 AS steps) FROM walk JOIN site_days AS earlier
      ON earlier.site_id = walk.site_id AND earlier.date::DATE = day - steps - 1 AND earlier.precip_sum = 0)
SELECT dry_days, {sql.CRASH_RATE_AGGREGATES}, avg(precip_sum) AS avg_precip
FROM (SELECT site_id, day, n, precip_sum, max(steps)::BIGINT AS dry_days FROM walk GROUP BY ALL) GROUP BY dry_days"""


def rolling_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crash and precipitation totals per site over trailing 7-day and 28-day windows."""
    return series.compute_rolling_totals(load_weather_days(Dataset(spark, data_dir)))


ROLLING_CRASH_COUNTS_SQL = f"""
WITH {sql.WEATHER_DAYS_CTE}
SELECT site_id, date, n AS crash_count,
       count(*) OVER week AS days_7, (sum(n) OVER week)::BIGINT AS crashes_7,
       sum(greatest(precip_sum, 0)) OVER week AS precip_7,
       count(*) OVER weeks AS days_28, (sum(n) OVER weeks)::BIGINT AS crashes_28,
       sum(greatest(precip_sum, 0)) OVER weeks AS precip_28
FROM days
WINDOW week AS (PARTITION BY site_id ORDER BY date::DATE RANGE INTERVAL 6 DAYS PRECEDING),
       weeks AS (PARTITION BY site_id ORDER BY date::DATE RANGE INTERVAL 27 DAYS PRECEDING)"""


def monthly_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly crashes and fatalities per site, with the year-over-year change in crashes."""
    return series.compute_monthly_trend(load_dated_crashes(Dataset(spark, data_dir)))


MONTHLY_CRASH_TREND_SQL = f"""
WITH {sql.DATED_CRASHES_CTE},
used AS (SELECT *, date_trunc('month', try_cast(date AS DATE)) AS month FROM dated
         WHERE {sql.is_valid_date_sql("date")} AND date >= '1900'),
calendar AS (SELECT site_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
             FROM used GROUP BY site_id),
months AS (SELECT site_id, month, count(state_case) AS crash_count, coalesce(sum(fatals), 0)::BIGINT AS fatals
           FROM calendar LEFT JOIN used USING (site_id, month) GROUP BY ALL)
SELECT months.site_id, strftime(months.month, '%Y-%m') AS year_month, months.crash_count, months.fatals,
       earlier.crash_count AS prior_year_count, months.crash_count / nullif(prior_year_count, 0) - 1 AS relative_change
FROM months LEFT JOIN months AS earlier
  ON earlier.site_id = months.site_id AND earlier.month = months.month - INTERVAL 1 YEAR"""


def ozone_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive high-ozone days per site and count the crashes in each."""
    data = Dataset(spark, data_dir)
    return series.ozone_episodes(
        data.sites, facts.aggregate_sensor_days(data.ozone), load_dated_crashes(data)
    )


OZONE_EPISODES_SQL = f"""
WITH {sql.OZONE_DAYS_CTE},
high AS (SELECT *, date::DATE AS day FROM ozone_days WHERE ozone_ppm >= 0.04),
starts AS (SELECT site_id, day FROM high EXCEPT SELECT site_id, day + 1 FROM high)
SELECT high.site_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days, max(ozone_ppm) AS peak_ozone,
       sum(n)::BIGINT AS crash_count
FROM high ASOF JOIN starts ON starts.site_id = high.site_id AND high.day >= starts.day
GROUP BY high.site_id, starts.day"""


def crash_latest_ozone(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each dated crash to its site's latest ozone reading, so sensor outages don't drop crashes."""
    data = Dataset(spark, data_dir)
    return series.join_ozone_asof(
        data.sites,
        facts.aggregate_sensor_days(data.ozone),
        data.crashes,
        data.case_specifics,
    )


CRASH_LATEST_OZONE_SQL = f"""
WITH {sql.DATED_CRASHES_CTE}, {sql.SITE_OZONE_CTE},
used AS (SELECT DISTINCT site_id, state_case, date FROM dated WHERE {sql.is_valid_date_sql("date")})
SELECT used.*, site_ozone.date AS reading_date, ozone_ppm, (used.date::DATE - reading_date::DATE)::INT AS age_days
FROM used ASOF LEFT JOIN site_ozone ON site_ozone.site_id = used.site_id AND used.date >= site_ozone.date"""


def ozone_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each sensor's daily ozone series by linear interpolation."""
    return series.fill_ozone_gaps(
        facts.aggregate_sensor_days(Dataset(spark, data_dir).ozone)
    )


OZONE_GAP_FILL_SQL = f"""
WITH {sql.OZONE_READINGS_CTE},
levels AS (SELECT sensor_id, date::DATE AS day, greatest(ozone_ppm, 0) AS level FROM readings),
calendar AS (SELECT sensor_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
             FROM levels GROUP BY sensor_id)
SELECT calendar.sensor_id, calendar.day::VARCHAR AS datetime,
       earlier.level + (later.level - earlier.level) * (calendar.day - earlier.day)
                       / greatest(later.day - earlier.day, 1) AS ozone_ppm,
       greatest(later.day - earlier.day - 1, 0)::INT AS gap_days
FROM calendar
ASOF JOIN levels AS earlier ON earlier.sensor_id = calendar.sensor_id AND calendar.day >= earlier.day
ASOF JOIN levels AS later ON later.sensor_id = calendar.sensor_id AND calendar.day <= later.day"""
