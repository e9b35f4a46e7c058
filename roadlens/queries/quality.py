"""Data quality checks for the stored tables and API responses."""

from pyspark.sql import DataFrame, SparkSession

from roadlens import schemas
from roadlens.analytics import series
from roadlens.plans import audits, changes
from roadlens.queries import definitions as sql
from roadlens.queries.inputs import create_scratch_warehouse
from roadlens.sources.crash_lists import RECORD_FIELDS
from roadlens.sources.dataset import Dataset


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys in the four stored tables."""
    data = Dataset(spark, data_dir)
    return audits.find_key_violations(
        {schema.name: data.read(schema) for schema in schemas.STORED_TABLES}
    )


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL ".join(
    f"SELECT '{schema.name}' AS table_name, {schema.key[0]} AS owner_id, {schema.key[1]} AS key_value, "
    f"count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows FROM {schema.name} AS whole_row "
    "GROUP BY ALL HAVING row_count > 1 OR key_value IS NULL"
    for schema in schemas.STORED_TABLES
)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached case details with no matching row in the crashes table."""
    data = Dataset(spark, data_dir)
    return audits.find_orphan_details(data.crashes, data.case_specifics)


CHECK_FOREIGN_KEY_SQL = """
SELECT * FROM case_specifics ANTI JOIN crashes USING (site_id, state_case) WHERE state_case IS NOT NULL"""


def misdated_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crashes that the views join to a date from another year because their case number is reused."""
    data = Dataset(spark, data_dir)
    return audits.misdated_crashes(data.crashes, data.case_specifics)


MISDATED_CRASHES_SQL = """
SELECT *, EXISTS (FROM case_specifics AS own WHERE own.site_id = pairs.site_id
                  AND own.state_case = pairs.state_case AND own.year = crash_year) AS has_own_detail
FROM (SELECT site_id, state_case, crashes.year AS crash_year, case_specifics.year AS cached_year,
             count(*) AS joined_rows
      FROM crashes JOIN case_specifics USING (site_id, state_case)
      WHERE crash_year <> cached_year GROUP BY ALL) AS pairs"""


def crash_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crashes matched at each join stage of the weather and ozone views, per site and year."""
    data = Dataset(spark, data_dir)
    return audits.compute_join_coverage(
        data.sites, data.weather, data.ozone, data.crashes, data.case_specifics
    )


CRASH_MATCH_COVERAGE_SQL = f"""
WITH details AS (SELECT site_id, state_case, printf('%d-%s-%s', year, month, day) AS date FROM case_specifics),
steps AS (
    SELECT site_id, state_case, 'detail' AS step FROM details
    UNION SELECT site_id, state_case, 'real' FROM details WHERE {sql.is_valid_date_sql("date")}
    UNION SELECT site_id, state_case, 'weather' FROM details JOIN weather USING (site_id, date)
    UNION SELECT site_id, state_case, 'ozone' FROM details JOIN sites USING (site_id)
          JOIN ozone ON ozone.sensor_id = sites.sensor_id AND datetime = date)
SELECT site_id, year, count(DISTINCT crash) AS crash_rows, count(*) FILTER (step = 'detail') AS with_detail,
       count(*) FILTER (step = 'real') AS with_real_date, count(*) FILTER (step = 'weather') AS with_weather,
       count(*) FILTER (step = 'ozone') AS with_ozone
FROM (SELECT *, row_number() OVER () AS crash FROM crashes) LEFT JOIN steps USING (site_id, state_case) GROUP BY ALL"""


def measurement_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored rows that violate the reports' range and unit assumptions, and count violations by rule."""
    data = Dataset(spark, data_dir)
    tables = {"weather": data.weather, "ozone": data.ozone, "crashes": data.crashes}
    return audits.validate_measurements(tables, create_scratch_warehouse(spark))


MEASUREMENT_VALIDATION_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, {owner_col} AS owner_id, '{rule}' AS rule, count(*) FILTER ({violation_expr}) AS bad_rows, "
    f"count(*) AS total_rows FROM {table} GROUP BY {owner_col} HAVING bad_rows > 0"
    for table, owner_col, rule, violation_expr in (
        ("weather", "site_id", "missing_precip", "precip_sum IS NULL"),
        (
            "weather",
            "site_id",
            "negative_amount",
            "precip_sum < 0 OR rain_sum < 0 OR snowfall_sum < 0",
        ),
        ("weather", "site_id", "min_above_max", "temp_min_f > temp_max_f"),
        ("ozone", "sensor_id", "missing_mean", "mean_values IS NULL"),
        ("ozone", "sensor_id", "negative_mean", "mean_values < 0"),
        ("ozone", "sensor_id", "min_above_max", "minimum_value > maximum_value"),
        (
            "ozone",
            "sensor_id",
            "not_ozone_ppm",
            "name IS DISTINCT FROM 'o3' OR units IS DISTINCT FROM 'ppm'",
        ),
        (
            "crashes",
            "site_id",
            "bad_position",
            "coalesce(abs(latitude) > 90 OR abs(longitude) > 180, true)",
        ),
        (
            "crashes",
            "site_id",
            "bad_count",
            "coalesce(fatals, 0) < 1 OR coalesce(vehicles, 0) < 1",
        ),
    )
)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges to backfill in each weather and ozone time series."""
    data = Dataset(spark, data_dir)
    return series.series_gaps(data.weather, data.ozone)


SERIES_GAPS_SQL = """
WITH covered (series, owner_id, day) AS (
    SELECT 'weather', site_id, date::DATE FROM weather WHERE date IS NOT NULL AND precip_sum IS NOT NULL
    UNION SELECT 'ozone', sensor_id, datetime::DATE FROM ozone WHERE datetime IS NOT NULL AND mean_values IS NOT NULL)
SELECT series, owner_id, (previous + 1)::VARCHAR AS gap_start, (day - 1)::VARCHAR AS gap_end,
       (day - previous - 1)::INT AS missing_days
FROM (SELECT *, lag(day) OVER (PARTITION BY series, owner_id ORDER BY day) AS previous FROM covered)
WHERE missing_days > 0"""


def crash_payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift by counting how often each crash record field is present, missing, null or a string."""
    return changes.profile_schema_drift(Dataset(spark, data_dir).crash_responses)


CRASH_PAYLOAD_DRIFT_SQL = f"""
WITH {sql.FETCHED_CRASHES_CTE},
fields AS (SELECT unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind FROM crash_records)
SELECT field_name, field_name IN {tuple(field for field, _ in RECORD_FIELDS.values())} AS expected,
       count(*) AS present_count, (SELECT count(*) FROM crash_records) - count(*) AS missing_count,
       count(*) FILTER (kind = 'NULL') AS null_count, count(*) FILTER (kind = 'VARCHAR') AS text_count
FROM fields GROUP BY field_name"""


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and magnitude of upstream revisions to each site's stored daily weather."""
    data = Dataset(spark, data_dir)
    return changes.summarize_weather_revisions(data.weather, data.weather_responses)


WEATHER_REVISIONS_SQL = f"""
WITH {sql.FETCHED_WEATHER_CTE},
sides AS (SELECT site_id, date, side, max(COLUMNS('^temp_|_sum$'))
          FROM (SELECT *, 1 AS side FROM weather UNION ALL SELECT *, 2 FROM new_weather) GROUP BY ALL),
shared AS (
    SELECT site_id, count(DISTINCT (temp_max_f, temp_min_f, precip_sum, rain_sum, snowfall_sum)) AS readings,
           count(DISTINCT [{sql.PRECIP_BUCKET}]) AS buckets,
           if(count(precip_sum) = 2, max(precip_sum) - min(precip_sum), NULL) AS change
    FROM sides WHERE date IS NOT NULL GROUP BY site_id, date HAVING count(*) = 2)
SELECT site_id, count(*) AS shared_days, count(*) FILTER (readings = 2) AS revised_days,
       count(*) FILTER (buckets = 2) AS rebucketed_days, max(change) AS max_precip_change
FROM shared GROUP BY site_id"""


def case_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cached crash dates that conflict with the latest successful lookup."""
    data = Dataset(spark, data_dir)
    return changes.find_stale_cached_dates(data.case_specifics, data.detail_responses)


CASE_DATE_CONFLICTS_SQL = f"""
WITH {sql.DETAIL_CALLS_CTE},
newest AS (
    SELECT site_id, state_case, case_year, printf('%d-%s-%s', year, month, day) AS answered_date, response_id
    FROM answers
    QUALIFY row_number() OVER (PARTITION BY site_id, state_case, case_year ORDER BY {sql.NEWEST_FIRST}) = 1)
SELECT DISTINCT site_id, state_case, year, printf('%d-%s-%s', year, month, day) AS cached_date,
       answered_date, response_id
FROM case_specifics JOIN newest USING (site_id, state_case)
WHERE year = case_year
  AND printf('%d-%02d-%02d', year, {sql.parse_integer_sql("month")}, {sql.parse_integer_sql("day")}) <> answered_date"""


def sensor_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each site's manually assigned sensor exists, measures ozone and covers the site's weather dates."""
    data = Dataset(spark, data_dir)
    return audits.audit_sensor_assignments(
        data.sites, data.sensors, data.weather, data.ozone
    )


SENSOR_ASSIGNMENT_AUDIT_SQL = f"""
WITH {sql.SITE_DAYS_CTE},
measured AS (SELECT sensor_id, datetime AS date, units FROM ozone
             WHERE name = 'o3' AND units IN ('ppm', 'ppb', 'µg/m³') AND mean_values IS NOT NULL),
coverage AS (SELECT site_id, sensor_id, count(DISTINCT date) AS weather_days,
                    count(DISTINCT date) FILTER (units IS NOT NULL) AS ozone_days, bool_or(units = 'ppm') AS in_ppm
             FROM sites LEFT JOIN site_days USING (site_id) LEFT JOIN measured USING (sensor_id, date) GROUP BY ALL)
SELECT site_id, sensor_id,
       CASE WHEN sensor_id IS NULL THEN 'no_sensor'
            WHEN sensor_id NOT IN (SELECT sensor_id FROM sensors) THEN 'unknown_sensor'
            WHEN sensor_id NOT IN (SELECT sensor_id FROM sensors WHERE name = 'o3') THEN 'not_ozone'
            WHEN weather_days = 0 THEN 'no_weather' WHEN ozone_days = 0 THEN 'no_overlap'
            WHEN NOT in_ppm THEN 'other_units' ELSE 'ok' END AS finding,
       weather_days, ozone_days
FROM coverage"""
