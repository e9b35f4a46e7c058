"""Queries that analyze crash rates by weather and ozone."""

from pyspark.sql import DataFrame, SparkSession

from roadlens.analytics import correlation, distributions, facts, rates, significance
from roadlens.queries import definitions as sql
from roadlens.queries.inputs import (
    load_dated_crashes,
    load_weather_and_ozone_days,
    load_weather_days,
)
from roadlens.sources.dataset import Dataset

_RATE_OF_JOINED = """count(DISTINCT (site_id, date)) AS days, count(state_case) AS crash_count,
       crash_count / days AS crashes_per_day, avg(fatals) AS avg_fatals"""


def crashes_per_day_by_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crashes per day by precipitation bucket at the site, state and overall levels."""
    data = Dataset(spark, data_dir)
    return rates.compute_rates_by_precipitation(load_weather_days(data), data.sites)


CRASHES_PER_DAY_BY_PRECIP_SQL = f"""
WITH {sql.WEATHER_DAYS_CTE},
levels AS (SELECT *, unnest(['site', 'state', 'all']) AS level FROM days LEFT JOIN sites USING (site_id))
SELECT level, if(level = 'all', NULL, state_code) AS state_code, if(level = 'site', site_id, NULL) AS site_id,
       {sql.PRECIP_BUCKET} AS bucket, {sql.CRASH_RATE_AGGREGATES}, count(*) FILTER (n > 0) AS crash_days
FROM levels GROUP BY 1, 2, 3, 4"""


def crashes_per_day_by_ozone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crashes per day and average fatalities by site and ozone bucket, using only ozone readings in ppm."""
    data = Dataset(spark, data_dir)
    return rates.compute_rates_by_ozone(
        data.sites, facts.aggregate_sensor_days(data.ozone), load_dated_crashes(data)
    )


CRASHES_PER_DAY_BY_OZONE_SQL = f"""
WITH {sql.SITE_OZONE_CTE}, {sql.DATED_CRASHES_CTE}
SELECT site_id, {sql.OZONE_BUCKET} AS bucket, {_RATE_OF_JOINED}
FROM site_ozone LEFT JOIN dated USING (site_id, date) GROUP BY 1, 2"""


def crashes_per_day_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crashes per day and severity by 10-degree band of daily minimum temperature, for wet and dry days."""
    return rates.compute_rates_by_temperature(
        load_weather_days(Dataset(spark, data_dir))
    )


CRASHES_PER_DAY_BY_TEMPERATURE_SQL = f"""
WITH {sql.SITE_DAYS_CTE}, {sql.DATED_CRASHES_CTE}
SELECT 10 * floor(temp_min_f / 10)::BIGINT AS band_from_f, precip_sum > 0 AS is_wet, {_RATE_OF_JOINED},
       avg(vehicles) AS avg_vehicles_involved
FROM site_days LEFT JOIN dated USING (site_id, date) WHERE temp_min_f IS NOT NULL AND precip_sum >= 0 GROUP BY 1, 2"""


def rain_snow_crash_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's crash rates and severity on snowy, rainy and dry days."""
    data = Dataset(spark, data_dir)
    return rates.compute_rates_by_hazard(load_weather_days(data), data.sites)


RAIN_SNOW_CRASH_RATES_SQL = f"""
WITH {sql.SITE_DAYS_CTE}, {sql.DATED_CRASHES_CTE},
hazards AS (
    SELECT state_code,
           CASE WHEN snowfall_sum > 0 THEN 'snow' WHEN rain_sum > 0 THEN 'rain'
                WHEN snowfall_sum = 0 AND rain_sum = 0 THEN 'dry' ELSE 'unknown' END AS hazard,
           {_RATE_OF_JOINED}, avg(vehicles) AS avg_vehicles_involved
    FROM site_days LEFT JOIN dated USING (site_id, date) LEFT JOIN sites USING (site_id) GROUP BY 1, 2)
SELECT hazards.*, hazards.crashes_per_day / nullif(dry.crashes_per_day, 0) AS ratio_to_dry
FROM hazards LEFT JOIN hazards AS dry
  ON dry.hazard = 'dry' AND dry.state_code IS NOT DISTINCT FROM hazards.state_code"""


def precip_ozone_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected crash counts on wet and dry days in each ozone bucket."""
    return rates.compute_rates_by_ozone_and_wetness(
        load_weather_and_ozone_days(Dataset(spark, data_dir))
    )


PRECIP_OZONE_CROSS_RATES_SQL = f"""
WITH {sql.WEATHER_DAYS_CTE}, {sql.SITE_OZONE_CTE},
used AS (SELECT *, avg(n) OVER (PARTITION BY site_id) AS site_mean
         FROM days JOIN site_ozone USING (site_id, date) WHERE precip_sum >= 0)
SELECT {sql.OZONE_BUCKET} AS ozone_bucket, precip_sum > 0 AS is_wet, count(*) AS days, sum(n)::BIGINT AS crash_count,
       sum(site_mean) AS expected_count, crash_count / nullif(expected_count, 0) AS ratio
FROM used GROUP BY 1, 2"""


def ozone_decile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crashes per day by ozone decile across all site-days."""
    data = Dataset(spark, data_dir)
    return rates.compute_rates_by_ozone_decile(
        data.sites, facts.aggregate_sensor_days(data.ozone), load_dated_crashes(data)
    )


OZONE_DECILE_RATES_SQL = f"""
WITH {sql.OZONE_DAYS_CTE}
SELECT decile, min(ozone_ppm) AS min_ozone, max(ozone_ppm) AS max_ozone, {sql.CRASH_RATE_AGGREGATES}
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY ozone_ppm) - 1) // count(*) OVER ())::INT AS decile FROM ozone_days)
GROUP BY decile"""


def wet_day_rate_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's wet-to-dry crash rate ratio (Mantel-Haenszel), stratified by site, month and weekday."""
    data = Dataset(spark, data_dir)
    return rates.wet_day_rate_ratio(load_weather_days(data), data.sites)


WET_DAY_RATE_RATIO_SQL = f"""
WITH {sql.WEATHER_DAYS_CTE},
halves AS (SELECT site_id, strftime(date::DATE, '%Y-%m %a') AS stratum, sign(precip_sum) AS wet, count(*) AS size,
                  sum(n) AS total FROM days GROUP BY ALL),
strata AS (SELECT site_id, wet.size AS w, dry.size AS d, wet.total AS a, dry.total AS b
           FROM halves AS wet JOIN halves AS dry USING (site_id, stratum) WHERE wet.wet = 1 AND dry.wet = 0)
SELECT state_code, count(*) AS strata, sum(a)::BIGINT AS wet_crashes, sum(b)::BIGINT AS dry_crashes,
       sum(a * d / (w + d)) / nullif(sum(b * w / (w + d)), 0) AS rate_ratio,
       sqrt(sum((a + b) * w * d / (w + d) ^ 2)
            / nullif(sum(a * d / (w + d)) * sum(b * w / (w + d)), 0)) AS log_std_error
FROM strata LEFT JOIN sites USING (site_id) GROUP BY state_code"""


def daily_crash_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's Pearson correlation of daily crashes with the five weather measures and ozone."""
    return correlation.compute_pearson_by_site(
        load_weather_and_ozone_days(Dataset(spark, data_dir))
    )


DAILY_CRASH_CORRELATION_SQL = f"""
WITH {sql.WEATHER_DAYS_CTE}, {sql.SITE_OZONE_CTE},
observations AS (
    UNPIVOT (SELECT * RENAME (ozone_ppm AS ozone) FROM days LEFT JOIN site_ozone USING (site_id, date))
    ON COLUMNS(* EXCLUDE (site_id, date, n)) INTO NAME measure VALUE amount)
SELECT site_id, measure, count(*) AS days,
       if(count(DISTINCT amount) > 1 AND count(DISTINCT n) > 1, corr(amount, n), NULL) AS correlation
FROM observations GROUP BY ALL"""


def pooled_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of daily crashes with precipitation and with ozone, pooled across sites."""
    return correlation.compute_pooled_spearman(
        load_weather_and_ozone_days(Dataset(spark, data_dir))
    )


POOLED_RANK_CORRELATION_SQL = f"WITH {sql.WEATHER_DAYS_CTE}, {sql.SITE_OZONE_CTE}\n" + "\nUNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count(*) AS days,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (SELECT rank() OVER (ORDER BY {column}) - rank() OVER (ORDER BY {column} DESC) AS x,
             rank() OVER (ORDER BY n) - rank() OVER (ORDER BY n DESC) AS y
      FROM days LEFT JOIN site_ozone USING (site_id, date) WHERE {column} IS NOT NULL)"""
    for measure, column in (("precip_sum", "precip_sum"), ("ozone", "ozone_ppm"))
)


def approx_crash_precip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's approximate precipitation quantiles over crashes and over all days."""
    data = Dataset(spark, data_dir)
    return distributions.compute_precipitation_quantiles(
        facts.aggregate_site_days(data.weather), data.sites, load_dated_crashes(data)
    )


def bootstrap_precip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crashes per day by precipitation bucket, with a 95% bootstrap confidence interval."""
    return distributions.bootstrap_rates(load_weather_days(Dataset(spark, data_dir)))


def site_effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each site's precipitation and ozone effects on crashes for significance, adjusted for season and weekday."""
    return significance.compute_site_effects(
        load_weather_and_ozone_days(Dataset(spark, data_dir))
    )
