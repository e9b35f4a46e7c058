"""Incremental loads and table maintenance that preserve stored history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadlens import schemas
from roadlens.plans import changes, compaction, enrichment, maintenance, merges
from roadlens.queries import definitions as sql
from roadlens.queries.inputs import (
    DEFAULT_RUN_DATE,
    load_dated_crashes,
    create_scratch_warehouse,
    load_weather_and_ozone_days,
    copy_to_scratch_warehouse,
)
from roadlens.session import run_concurrently
from roadlens.sources.dataset import Dataset


def incremental_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the crash date cache with lookup results for uncached cases."""
    data = Dataset(spark, data_dir)
    return enrichment.extend_cache(
        data.crashes,
        data.detail_responses,
        copy_to_scratch_warehouse(data, schemas.CASE_SPECIFICS),
    )


INCREMENTAL_ENRICHMENT_SQL = f"""
WITH {sql.extended_cache_sql("crashes")}
SELECT *, false AS is_new FROM case_specifics UNION ALL SELECT *, true FROM new_details"""


def enrichment_by_case_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve crash dates by case number and year, falling back to lookups on a cache miss."""
    data = Dataset(spark, data_dir)
    return enrichment.date_by_case_year(
        data.crashes,
        data.case_specifics,
        data.detail_responses,
        create_scratch_warehouse(spark),
    )


ENRICHMENT_BY_CASE_YEAR_SQL = f"""
WITH {sql.DETAIL_CALLS_CTE},
offers (site_id, state_case, year, month, day, origin, fetched_at, response_id) AS (
    SELECT *, 'cache', NULL, NULL FROM case_specifics WHERE month IS NOT NULL AND day IS NOT NULL
    UNION ALL
    SELECT site_id, state_case, year, month, day, 'lookup', fetched_at, response_id FROM answers WHERE year = case_year
    UNION ALL
    SELECT site_id, state_case, year, NULL, NULL, 'pending', NULL, NULL FROM crashes)
SELECT site_id, state_case, year, month, day, origin FROM offers SEMI JOIN crashes USING (site_id, state_case, year)
QUALIFY row_number() OVER (
    PARTITION BY site_id, state_case, year ORDER BY origin, fetched_at, response_id, month, day) = 1"""


def case_cache_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the crash date cache, removing placeholders, duplicates and invalid dates."""
    return enrichment.repair_cache(
        copy_to_scratch_warehouse(Dataset(spark, data_dir), schemas.CASE_SPECIFICS)
    )


CASE_CACHE_REPAIR_SQL = r"""
SELECT site_id, state_case, year, strftime(min(date), '%m') AS month, strftime(min(date), '%d') AS day
FROM (SELECT *, try(make_date(year, month::INT, day::INT)) AS date FROM case_specifics
      WHERE year BETWEEN 1900 AND 9999 AND regexp_full_match(month, '\d\d?') AND regexp_full_match(day, '\d\d?'))
WHERE state_case IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3"""


def weather_append_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored weather history and append fetched days that are not already present."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.weather.replace(data.weather.distinct())
    return merges.append_new_weather_days(data.weather_responses, warehouse)


WEATHER_APPEND_NEW_DAYS_SQL = f"""
WITH {sql.FETCHED_WEATHER_CTE}
SELECT *, false AS is_new FROM weather
UNION SELECT *, true FROM new_weather ANTI JOIN weather USING (site_id, date) WHERE date IS NOT NULL"""


def crashes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched crash lists into the stored crashes, keeping years that are no longer fetched."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    merges.adopt_crashes(data.crashes, warehouse)
    return merges.upsert_crashes(data.crash_responses, warehouse)


CRASHES_UPSERT_SQL = f"""
WITH {sql.FETCHED_CRASHES_CTE},
sides AS (SELECT *, 1 AS side FROM crashes UNION ALL SELECT *, 2 FROM new_crashes)
SELECT * EXCLUDE (side), ['kept', 'inserted', 'replaced'][bit_or(side) OVER crash] AS action
FROM sides WHERE state_case IS NOT NULL AND year IS NOT NULL
WINDOW crash AS (PARTITION BY site_id, year, state_case)
QUALIFY row_number() OVER (crash ORDER BY side DESC, fatals DESC, vehicles DESC, city DESC, county DESC,
                                          latitude DESC, longitude DESC, state DESC, road_occurred DESC) = 1"""


def ozone_window_backfill(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Deduplicate the stored ozone rows and upsert readings within the weather window from all sensor pages."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    warehouse.ozone.replace(data.ozone.distinct())
    return merges.backfill_ozone(data.sensor_responses, warehouse, run_date)


OZONE_WINDOW_BACKFILL_SQL = f"""
WITH {sql.FETCHED_OZONE_CTE},
winners AS (FROM current_ozone WHERE datetime BETWEEN '2022-03-15' AND '2023-03-15')
SELECT *, true AS is_fetched FROM winners
UNION SELECT *, false FROM ozone ANTI JOIN winners USING (sensor_id, datetime)"""


def crash_change_feed(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build a change feed of crashes added, removed or revised at the source since the last load."""
    data = Dataset(spark, data_dir)
    return changes.build_change_feed(data.crashes, data.crash_responses, run_date)


CRASH_CHANGE_FEED_SQL = f"""
WITH {sql.FETCHED_CRASHES_CTE},
old_side AS (SELECT site_id, year, state_case, 1 AS was, max(fatals) AS old_fatals, max(vehicles) AS old_vehicles
             FROM crashes GROUP BY ALL),
new_side AS (SELECT site_id, year, state_case, 1 AS now, max(fatals) AS new_fatals, max(vehicles) AS new_vehicles
             FROM new_crashes GROUP BY ALL)
SELECT site_id, year, state_case, if(was IS NULL, 'added', if(now IS NULL, 'removed', 'revised')) AS change,
       old_fatals, new_fatals, old_vehicles, new_vehicles
FROM old_side FULL JOIN new_side USING (site_id, year, state_case)
WHERE site_id IN (FROM complete_sites) AND state_case IS NOT NULL AND year BETWEEN 2022 AND 2025
  AND (was, old_fatals, old_vehicles) IS DISTINCT FROM (now, new_fatals, new_vehicles)"""


def crash_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each crash's reported fatality and vehicle counts across fetches."""
    versions = changes.build_version_history(Dataset(spark, data_dir).crash_responses)
    return create_scratch_warehouse(spark).table("crash_versions").replace(versions)


CRASH_VERSION_HISTORY_SQL = f"""
WITH {sql.FETCHED_CRASHES_CTE},
sightings AS (
    SELECT site_id, year, state_case, fetched_at, response_id, max(fatals) AS fatals, max(vehicles) AS vehicles
    FROM fetched_crashes WHERE year IS NOT NULL AND state_case IS NOT NULL GROUP BY ALL),
starts AS (
    FROM sightings WINDOW seen AS (PARTITION BY site_id, year, state_case ORDER BY fetched_at, response_id)
    QUALIFY row_number() OVER seen = 1 OR fatals IS DISTINCT FROM lag(fatals) OVER seen
         OR vehicles IS DISTINCT FROM lag(vehicles) OVER seen)
SELECT site_id, year, state_case, row_number() OVER crash AS version, fatals, vehicles,
       fetched_at AS valid_from, lead(fetched_at) OVER crash AS valid_to
FROM starts WINDOW crash AS (PARTITION BY site_id, year, state_case ORDER BY fetched_at, response_id)"""


def precip_freq_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the precipitation report, then incrementally refresh it for sites with newly dated crashes."""
    data = Dataset(spark, data_dir)
    warehouse = copy_to_scratch_warehouse(data, schemas.CASE_SPECIFICS)
    maintenance.store_precip_report(data.weather, data.crashes, warehouse)
    return maintenance.update_precip_report(
        data.weather, data.crashes, data.detail_responses, warehouse
    )


PRECIP_FREQ_MAINTENANCE_SQL = f"""
WITH {sql.extended_cache_sql("crashes")}
SELECT later.*, later.crash_count - earlier.crash_count AS added_crashes
FROM ({sql.precip_frequency_sql(cache="extended_cache")}) AS later JOIN ({sql.precip_frequency_sql()}) AS earlier
  ON later.site_id = earlier.site_id
 AND later.precipitation_buckets IS NOT DISTINCT FROM earlier.precipitation_buckets"""


def daily_site_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per site and day with weather, ozone and crash totals, partitioned by month."""
    return maintenance.write_daily_facts(
        load_weather_and_ozone_days(Dataset(spark, data_dir)),
        create_scratch_warehouse(spark),
    )


DAILY_SITE_FACTS_SQL = f"""
WITH {sql.SITE_DAYS_CTE}, {sql.DATED_CRASHES_CTE}, {sql.SITE_OZONE_CTE}
SELECT site_days.*, ozone_ppm, count(state_case) AS crash_count,
       coalesce(sum(fatals), 0)::BIGINT AS fatals, coalesce(sum(vehicles), 0)::BIGINT AS vehicles
FROM site_days LEFT JOIN site_ozone USING (site_id, date) LEFT JOIN dated USING (site_id, date) GROUP BY ALL"""


def history_accumulation(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Merge all four sources into a copy of the stored history and report how the daily facts change."""
    data = Dataset(spark, data_dir)
    warehouse = copy_to_scratch_warehouse(data, *schemas.CORE_TABLES)
    maintenance.write_daily_facts(
        maintenance.diff_daily_facts(warehouse, load_dated_crashes(data)), warehouse
    )
    return merges.merge_responses(data.responses, run_date, warehouse)


HISTORY_ACCUMULATION_SQL = f"""
WITH earlier AS ({DAILY_SITE_FACTS_SQL}),
merged_weather AS (SELECT * EXCLUDE (is_new) FROM ({WEATHER_APPEND_NEW_DAYS_SQL})),
merged_crashes AS (SELECT * EXCLUDE (action) FROM ({CRASHES_UPSERT_SQL})),
merged_ozone AS (SELECT * EXCLUDE (is_fetched) FROM ({OZONE_WINDOW_BACKFILL_SQL})),
dates AS (WITH crashes AS (FROM merged_crashes) FROM ({ENRICHMENT_BY_CASE_YEAR_SQL})),
merged_cache AS (FROM case_specifics UNION ALL SELECT * EXCLUDE (origin) FROM dates WHERE origin = 'lookup'),
later AS (
    WITH weather AS (FROM merged_weather), crashes AS (FROM merged_crashes), ozone AS (FROM merged_ozone),
         case_specifics AS (FROM merged_cache)
    FROM ({DAILY_SITE_FACTS_SQL}))
SELECT later.*, CASE WHEN earlier.date IS NULL THEN 'added'
                     WHEN earlier IS DISTINCT FROM later THEN 'changed' ELSE 'unchanged' END AS change
FROM later LEFT JOIN earlier ON later.site_id = earlier.site_id AND later.date = earlier.date"""


def response_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the four response logs to one response per request and archive the rest."""
    data = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    logs = [warehouse.table(schema) for schema in schemas.RESPONSE_TABLES]
    run_concurrently(
        spark, [partial(log.replace, data.read(log.schema)) for log in logs]
    )
    return compaction.compact_logs(logs)


RESPONSE_LOG_COMPACTION_SQL = f"""
WITH {sql.WEATHER_CALLS_CTE}, {sql.CRASH_CALLS_CTE}, {sql.DETAIL_CALLS_CTE}, {sql.SENSOR_CALLS_CTE},
calls (source, response_id, owner_id, fetched_at, is_usable, request) AS (
    SELECT 'weather', response_id, site_id, fetched_at, reason IS NULL,
           json_array(latitude, longitude, start_date, end_date) FROM weather_calls
    UNION ALL SELECT 'crash', response_id, site_id, fetched_at, reason IS NULL,
           json_array(state_code, county_code, from_year, to_year, page) FROM crash_calls
    UNION ALL SELECT 'detail', response_id, site_id, fetched_at, reason IS NULL,
           json_array(state_code, case_year, state_case) FROM detail_calls
    UNION ALL SELECT 'sensor', response_id, sensor_id, fetched_at, reason IS NULL,
           json_array(page, page_size) FROM sensor_calls),
placed AS (SELECT *, row_number() OVER (ORDER BY fetched_at, response_id) AS place FROM calls)
SELECT * EXCLUDE (request, place), count(*) OVER asked - 1 AS archived
FROM placed WINDOW asked AS (PARTITION BY source, owner_id, request)
QUALIFY row_number() OVER (asked ORDER BY is_usable DESC, if(source = 'detail' AND is_usable, place, -place)) = 1"""
