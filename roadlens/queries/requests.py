"""Queries that plan API requests and filter responses to the requested scope."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadlens.functions.dates import in_study_window
from roadlens.plans import changes, enrichment, paging
from roadlens.queries import definitions as sql
from roadlens.queries.inputs import DEFAULT_RUN_DATE
from roadlens.sources.dataset import Dataset
from roadlens.sources.requests import request_plan
from roadlens.sources.sensor_pages import DEFAULT_PAGE, Page


def refresh_request_plan(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[str] = (DEFAULT_RUN_DATE, "2024-02-29"),
) -> DataFrame:
    """Return the weather window, crash years and sensor page to request for each site and run date."""
    return request_plan(Dataset(spark, data_dir).sites, run_dates)


REFRESH_REQUEST_PLAN_SQL = """
SELECT site_id, run::VARCHAR AS as_of, latitude, longitude,
       (run - INTERVAL 3 YEARS)::DATE::VARCHAR AS start_date, (run - INTERVAL 2 YEARS)::DATE::VARCHAR AS end_date,
       year(run) - 3 AS from_year, year(run) AS to_year,
       printf('fromCaseYear=%d&toCaseYear=%d&state=%d&county=%d&format=json',
              from_year, to_year, state_code, county_code) AS crash_query,
       sensor_id, if(sensor_id IS NULL, NULL, 3)::BIGINT AS page, if(sensor_id IS NULL, NULL, 1000)::BIGINT AS page_size
FROM (SELECT *, unnest([DATE '2025-03-15', DATE '2024-02-29']) AS run FROM sites)"""


def pending_case_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending date lookups as a single queue across all sites, each with its earliest start time."""
    data = Dataset(spark, data_dir)
    return enrichment.lookup_queue(data.sites, data.crashes, data.case_specifics)


PENDING_CASE_LOOKUPS_SQL = """
SELECT site_id, state_case, year,
       printf('stateCase=%s&caseYear=%d&state=%d&format=json', state_case, year, state_code) AS detail_query,
       3 * row_number() OVER (ORDER BY site_id, year, state_case) AS earliest_second
FROM (SELECT DISTINCT site_id, state_case, year FROM crashes WHERE state_case IS NOT NULL AND year IS NOT NULL)
JOIN sites USING (site_id) ANTI JOIN case_specifics USING (site_id, state_case)"""


def filter_date_window(
    spark: SparkSession, data_dir: str, run_date: str = "2024-08-31"
) -> DataFrame:
    """Filter stored weather to the study window, from three to two years before the run date."""
    return Dataset(spark, data_dir).weather.filter(
        in_study_window(col("date"), run_date)
    )


FILTER_DATE_WINDOW_SQL = "SELECT * FROM weather WHERE date::DATE BETWEEN DATE '2021-08-31' AND DATE '2022-08-31'"


def filter_location_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter fetched crash records to the requested state, county and year range."""
    return changes.extract_requested_records(Dataset(spark, data_dir).crash_responses)


FILTER_LOCATION_YEARS_SQL = f"""
WITH {sql.FETCHED_CRASHES_CTE}
SELECT response_id, site_id, state_case, year, fatals, vehicles FROM fetched_crashes
WHERE state_number = state_code AND county_number = county_code AND year BETWEEN from_year AND to_year"""


def page_slice(
    spark: SparkSession, data_dir: str, page: Page = DEFAULT_PAGE
) -> DataFrame:
    """Return one page of each sensor's fetched daily history, ordered by date."""
    return paging.get_history_page(Dataset(spark, data_dir).sensor_responses, page)


PAGE_SLICE_SQL = f"""
WITH {sql.FETCHED_OZONE_CTE}
SELECT sensor_id, datetime, row_number() OVER (PARTITION BY sensor_id ORDER BY datetime) AS position,
       max(mean_values) AS mean_values
FROM fetched_ozone WHERE datetime IS NOT NULL GROUP BY sensor_id, datetime QUALIFY position BETWEEN 2001 AND 3000"""


def ozone_relevant_pages(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag the pages of each sensor's history that overlap the run's weather window."""
    return paging.flag_relevant_pages(
        Dataset(spark, data_dir).sensor_responses, run_date
    )


OZONE_RELEVANT_PAGES_SQL = f"""
WITH {sql.FETCHED_OZONE_CTE}
SELECT sensor_id, page_size, page, count(place) AS result_count, min(datetime) AS first_day, max(datetime) AS last_day,
       count(DISTINCT datetime) FILTER (datetime BETWEEN '2022-03-15' AND '2023-03-15') AS window_days,
       window_days > 0 AS relevant
FROM sensor_pages LEFT JOIN (SELECT response_id, place, datetime FROM fetched_ozone) USING (response_id)
WHERE age = 1 GROUP BY 1, 2, 3"""
