"""Queries that replay all stored responses through the streaming jobs in several micro-batches with a restart.

State is discarded after each query, so it uses one partition per core rather than being sized for growth.
"""

from pyspark.sql import DataFrame, SparkSession

from roadlens.queries import definitions as sql
from roadlens.queries.inputs import create_scratch_warehouse
from roadlens.sources.dataset import Dataset
from roadlens.streaming import monitoring, tables
from roadlens.streaming.replay import replay
from roadlens.streaming.runtime import StreamJob


def _replay_and_read_output(
    data: Dataset, job: StreamJob, *extra_jobs: StreamJob
) -> DataFrame:
    warehouse = create_scratch_warehouse(data.spark)
    replay(
        [job, *extra_jobs],
        data,
        warehouse,
        state_partitions=data.spark.sparkContext.defaultParallelism,
    )
    return job.read(warehouse)


def stream_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily weather as responses arrive, keeping the latest fetched values for each site and date."""
    return _replay_and_read_output(
        Dataset(spark, data_dir), tables.CURRENT_WEATHER_JOB, tables.WEATHER_REJECTS_JOB
    )


STREAM_WEATHER_UPSERT_SQL = f"""
WITH {sql.FETCHED_WEATHER_CTE}
SELECT * EXCLUDE (age, place) FROM fetched_weather WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY age, place DESC) = 1"""


def stream_case_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crash date cache from scratch using each case's first successful lookup."""
    return _replay_and_read_output(Dataset(spark, data_dir), tables.CASE_CACHE_JOB)


STREAM_CASE_CACHE_SQL = f"""
WITH {sql.DETAIL_CALLS_CTE}
SELECT site_id, state_case, year, month, day FROM answers
QUALIFY row_number() OVER (PARTITION BY site_id, state_case ORDER BY case_year, fetched_at, response_id) = 1"""


def stream_precip_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join crash dates from lookups to stored weather and count crashes by site and precipitation bucket."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    cores = spark.sparkContext.defaultParallelism
    job = tables.build_crashes_by_precipitation_job(data.weather, warehouse, cores)
    replay([job], data, warehouse, state_partitions=cores)
    return job.read(warehouse)


STREAM_PRECIP_CRASH_COUNTS_SQL = f"""
WITH {sql.DETAIL_CALLS_CTE}, {sql.SITE_DAYS_CTE}
SELECT site_id, {sql.PRECIP_BUCKET} AS bucket, count(*) AS crash_count, count(DISTINCT date) AS crash_days
FROM (SELECT DISTINCT site_id, case_year, state_case, printf('%d-%s-%s', year, month, day) AS date FROM answers)
JOIN site_days USING (site_id, date) GROUP BY 1, 2"""


def stream_crash_detail_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join crash list records to successful date lookups fetched up to one day later."""
    return _replay_and_read_output(
        Dataset(spark, data_dir), tables.ANSWERED_LISTINGS_JOB
    )


STREAM_CRASH_DETAIL_JOIN_SQL = f"""
WITH {sql.FETCHED_CRASHES_CTE}, {sql.DETAIL_CALLS_CTE}
SELECT DISTINCT listed.response_id AS crash_response_id, answers.response_id AS detail_response_id,
       site_id, state_case, case_year, printf('%d-%s-%s', answers.year, month, day) AS crash_date,
       (epoch_us(answers.fetched_at) - epoch_us(listed.fetched_at)) // 1000000 AS wait_seconds
FROM fetched_crashes AS listed JOIN answers USING (site_id, state_case)
WHERE listed.year = case_year AND answers.fetched_at BETWEEN listed.fetched_at AND listed.fetched_at + INTERVAL 1 DAY"""


def stream_high_ozone_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's monthly count of high-ozone days as new and revised pages arrive."""
    return _replay_and_read_output(
        Dataset(spark, data_dir), tables.MONTHLY_HIGH_OZONE_JOB
    ).filter("days > 0")


STREAM_HIGH_OZONE_DAYS_SQL = f"""
WITH {sql.FETCHED_OZONE_CTE}
SELECT sensor_id, left(datetime, 7) AS year_month, count(*) AS days,
       count(*) FILTER (mean_values >= 0.04) AS high_days, max(mean_values) AS peak_ozone
FROM current_ozone WHERE name = 'o3' AND units = 'ppm' AND mean_values IS NOT NULL GROUP BY ALL"""


def stream_lookup_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each date lookup's status across retries: resolved, unreleased or failing."""
    return _replay_and_read_output(
        Dataset(spark, data_dir), monitoring.LOOKUP_STATUS_JOB
    )


STREAM_LOOKUP_STATUS_SQL = f"""
WITH {sql.DETAIL_CALLS_CTE}
SELECT site_id, case_year, state_case,
       CASE WHEN bool_or(reason IS NULL) THEN 'resolved'
            WHEN first(status = 200 AND (doc ->> 'Count') = '0' ORDER BY {sql.NEWEST_FIRST}) THEN 'unreleased'
            ELSE 'failing' END AS lookup_state,
       count(*) AS attempts, min(fetched_at) AS first_at, min(fetched_at) FILTER (reason IS NULL) AS resolved_at
FROM detail_calls GROUP BY 1, 2, 3"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly request volume, timeouts and throttling for each of the four sources."""
    return _replay_and_read_output(
        Dataset(spark, data_dir), monitoring.HOURLY_HEALTH_JOB
    )


STREAM_FETCH_HEALTH_SQL = """
WITH all_calls AS (
    SELECT 'weather' AS source, response_id, fetched_at, status FROM weather_responses
    UNION SELECT 'crash', response_id, fetched_at, status FROM crash_responses
    UNION SELECT 'detail', response_id, fetched_at, status FROM detail_responses
    UNION SELECT 'sensor', response_id, fetched_at, status FROM sensor_responses)
SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS calls,
       count(*) FILTER (status = 200) AS ok_calls, count(*) FILTER (status = 429) AS throttled,
       calls - count(status) AS timeouts, calls - ok_calls - throttled - timeouts AS other_errors
FROM all_calls GROUP BY 1, 2"""


def stream_lookup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each site's date lookups and count requests that violate the three-second minimum interval."""
    return monitoring.sessionize_bursts(
        _replay_and_read_output(Dataset(spark, data_dir), monitoring.LOOKUP_BURSTS_JOB)
    )


STREAM_LOOKUP_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY site_id ORDER BY fetched_at) AS gap
    FROM (SELECT DISTINCT response_id, site_id, fetched_at FROM detail_responses)),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECONDS) OVER (PARTITION BY site_id ORDER BY fetched_at) AS session
    FROM gaps)
SELECT site_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at, count(*) AS calls,
       count(*) FILTER (gap < INTERVAL 3 SECONDS) AS hasty_calls
FROM numbered GROUP BY site_id, session"""
