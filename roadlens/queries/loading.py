"""Queries for the batch refresh and its individual stages: parsing, loading and publishing."""

from pyspark.sql import DataFrame, SparkSession

from roadlens import schemas
from roadlens.plans import audits, ingest, views
from roadlens.plans.refresh import Refresh, refresh
from roadlens.queries import definitions as sql
from roadlens.queries.inputs import create_scratch_warehouse, copy_to_scratch_warehouse
from roadlens.sources import landing
from roadlens.sources.dataset import Dataset
from roadlens.sources.sensor_pages import DEFAULT_PAGE, Page

_READINESS = f"""{sql.FETCHED_WEATHER_CTE}, {sql.FETCHED_CRASHES_CTE}, {sql.FETCHED_OZONE_CTE},
readiness AS (
    SELECT site_id, sensor_id,
           site_id IN (SELECT site_id FROM weather_calls WHERE reason IS NULL) AS weather_ok,
           site_id IN (FROM complete_sites) AS crashes_ok,
           sensor_id IS NULL
               OR sensor_id IN (SELECT sensor_id FROM sensor_pages WHERE page = 3 AND page_size = 1000) AS sensor_ok
    FROM sites),
ready AS (SELECT site_id, sensor_id FROM readiness WHERE weather_ok AND crashes_ok AND sensor_ok)"""

_REFRESHED = f"""{_READINESS},
ready_crashes AS (FROM new_crashes SEMI JOIN ready USING (site_id)),
{sql.extended_cache_sql("ready_crashes")},
final_weather AS (
    FROM weather ANTI JOIN ready USING (site_id) UNION ALL FROM new_weather SEMI JOIN ready USING (site_id)),
final_crashes AS (FROM crashes ANTI JOIN ready USING (site_id) UNION ALL FROM ready_crashes),
final_ozone AS (
    FROM ozone ANTI JOIN ready USING (sensor_id) UNION ALL FROM new_ozone SEMI JOIN ready USING (sensor_id))"""


def batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the stored tables from the API responses and return both published frequency views."""
    data = Dataset(spark, data_dir)
    run = refresh(
        data.sites,
        data.responses,
        copy_to_scratch_warehouse(data, *schemas.STORED_TABLES).location,
    )
    return views.frequency_report(run.warehouse)


BATCH_REFRESH_SQL = f"""
WITH {_REFRESHED}
SELECT 'crashes_precip_freq' AS view_name, * RENAME (precipitation_buckets AS bucket)
FROM ({sql.precip_frequency_sql("final_weather", "final_crashes", "extended_cache")})
UNION ALL
SELECT 'crashes_ozone_freq', * FROM ({sql.ozone_frequency_sql("final_ozone", "final_crashes", "extended_cache")})"""


def batch_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt a refresh after two tables, restart it and summarize each table's keys."""
    data = Dataset(spark, data_dir)
    run_id = "recovery-drill"
    partial_run = Refresh(
        data.sites,
        data.responses,
        copy_to_scratch_warehouse(data, *schemas.STORED_TABLES),
        run_id,
    )
    partial_run.load(schemas.CASE_SPECIFICS.name)
    partial_run.load(schemas.WEATHER.name)

    warehouse = refresh(
        data.sites, data.responses, partial_run.warehouse.location, run_id
    ).warehouse
    return audits.summarize_keys(
        {schema.name: warehouse.query(schema.name) for schema in schemas.STORED_TABLES}
    )


BATCH_REFRESH_RESTART_SQL = f"""
WITH {_REFRESHED},
stored_keys (table_name, owner_id, key) AS (
    SELECT 'weather', site_id, date FROM final_weather
    UNION ALL SELECT 'crashes', site_id, state_case FROM final_crashes
    UNION ALL SELECT 'case_specifics', site_id, state_case FROM extended_cache
    UNION ALL SELECT 'ozone', sensor_id, datetime FROM final_ozone)
SELECT table_name, owner_id, count(*) AS row_count, count(DISTINCT key) AS key_count,
       min(key) AS first_key, max(key) AS last_key
FROM stored_keys GROUP BY ALL"""


def refresh_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sites are ready to refresh and which failed sources block the others."""
    data = Dataset(spark, data_dir)
    return Refresh(
        data.sites, data.responses, create_scratch_warehouse(spark)
    ).site_status()


REFRESH_SITE_STATUS_SQL = f"WITH {_READINESS} SELECT *, weather_ok AND crashes_ok AND sensor_ok AS ready FROM readiness"


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather table from each site's latest valid response."""
    return ingest.ingest_weather(
        Dataset(spark, data_dir).weather_responses, create_scratch_warehouse(spark)
    )


WEATHER_INGEST_SQL = f"WITH {sql.FETCHED_WEATHER_CTE} SELECT * FROM new_weather"


def crash_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crashes table from the latest valid response for each site and page."""
    return ingest.ingest_crash_lists(
        Dataset(spark, data_dir).crash_responses, create_scratch_warehouse(spark)
    )


CRASH_LIST_INGEST_SQL = f"WITH {sql.FETCHED_CRASHES_CTE} SELECT * FROM new_crashes"


def ozone_ingest(
    spark: SparkSession, data_dir: str, page: Page = DEFAULT_PAGE
) -> DataFrame:
    """Load the ozone table from one page of each sensor's history."""
    return ingest.ingest_ozone(
        Dataset(spark, data_dir).sensor_responses, create_scratch_warehouse(spark), page
    )


OZONE_INGEST_SQL = f"WITH {sql.FETCHED_OZONE_CTE} SELECT * FROM new_ozone"


def weather_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write weather payloads as JSON to a landing directory, ingest only those files and summarize each payload."""
    warehouse = create_scratch_warehouse(spark)
    landing_dir = warehouse.path("landing")
    landing.write_envelopes(Dataset(spark, data_dir).weather_responses, landing_dir)
    return ingest.ingest_landed_weather(
        landing.read_envelopes(spark, landing_dir), warehouse
    )


WEATHER_FILES_INGEST_SQL = f"""
WITH {sql.WEATHER_CALLS_CTE}
SELECT response_id, true AS accepted, len(dates) AS day_count, list_min(dates) AS first_date,
       list_max(dates) AS last_date, len([amount FOR amount IN precips IF amount > 0]) AS wet_days
FROM weather_calls WHERE reason IS NULL
UNION ALL BY NAME
SELECT response_id, false AS accepted FROM weather_calls WHERE reason IS NOT NULL AND status = 200 AND body <> ''"""


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses from all four sources and return their rejection reasons."""
    return ingest.quarantine(
        Dataset(spark, data_dir).responses, create_scratch_warehouse(spark)
    ).drop("fetched_at", "body")


RESPONSE_REJECTS_SQL = f"""
WITH {sql.WEATHER_CALLS_CTE}, {sql.CRASH_CALLS_CTE}, {sql.DETAIL_CALLS_CTE}, {sql.SENSOR_CALLS_CTE},
calls (source, response_id, status, reason, message) AS (
    SELECT 'weather', response_id, status, reason, if(reason = 'error_payload', doc ->> 'reason', NULL)
    FROM weather_calls
    UNION ALL SELECT 'crash', response_id, status, reason, NULL FROM crash_calls
    UNION ALL SELECT 'detail', response_id, status, reason, NULL FROM detail_calls
    UNION ALL SELECT 'sensor', response_id, status, reason, NULL FROM sensor_calls)
SELECT * FROM calls WHERE reason IS NOT NULL"""


def load_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the four typed tables, load them twice to show that loads overwrite, and profile their columns."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    tables = {schema.name: data.read(schema) for schema in schemas.STORED_TABLES}
    warehouse.recreate()
    warehouse.load(tables)
    warehouse.load(tables)
    warehouse.register()
    return audits.describe_tables({name: warehouse.query(name) for name in tables})


LOAD_TYPED_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{schema.name}' AS table_name, '{column}' AS column_name, {position} AS position, '{dtype}' AS data_type, "
    f"count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count FROM {schema.name}"
    for schema in schemas.STORED_TABLES
    for position, (column, dtype) in enumerate(schema.types.items(), start=1)
)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six views, reload their base tables, republish and return the totals for each view."""
    data = Dataset(spark, data_dir)
    warehouse = copy_to_scratch_warehouse(data, *schemas.CORE_TABLES)
    views.publish(warehouse)
    warehouse.load({schema.name: data.read(schema) for schema in schemas.CORE_TABLES})
    views.publish(warehouse)
    return views.view_totals(warehouse)


PUBLISH_VIEWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{view}' AS view_name, site_id, count(*) AS row_count, {crash_count_expr}::BIGINT AS crash_rows "
    f"FROM {source_sql} GROUP BY site_id"
    for view, crash_count_expr, source_sql in (
        (
            "crash_weather",
            "count(*)",
            f"{sql.join_crashes_sql('weather', 'date')} WHERE state_case IS NOT NULL",
        ),
        (
            "weather_crashes_by_day",
            "count(state_case)",
            sql.join_crashes_sql("weather", "date"),
        ),
        ("crashes_precip_freq", "sum(crash_count)", f"({sql.precip_frequency_sql()})"),
        (
            "crash_ozone",
            "count(*)",
            f"{sql.join_crashes_sql(sql.site_readings_sql(), 'datetime')} WHERE state_case IS NOT NULL",
        ),
        (
            "ozone_crashes_by_day",
            "count(state_case)",
            sql.join_crashes_sql(sql.site_readings_sql(), "datetime"),
        ),
        ("crashes_ozone_freq", "sum(crash_count)", f"({sql.ozone_frequency_sql()})"),
    )
)
