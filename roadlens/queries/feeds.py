"""The full response history of each service, flattened into typed rows with their response ID.

Loads keep only the latest response per request. These queries expose all of them for lineage tracing.
"""

from pyspark.sql import DataFrame, SparkSession

from roadlens.queries import definitions as sql
from roadlens.sources import case_details, crash_lists, sensor_pages, weather
from roadlens.sources.dataset import Dataset
from roadlens.sources.responses import deduplicate_usable


def weather_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every usable weather response into one row per day."""
    return weather.days(
        deduplicate_usable(weather.decode(Dataset(spark, data_dir).weather_responses)),
        "response_id",
    )


WEATHER_FLATTEN_SQL = (
    f"WITH {sql.FETCHED_WEATHER_CTE} SELECT * EXCLUDE (age, place) FROM fetched_weather"
)


def crash_records_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every usable crash list into one row per record."""
    usable_responses = deduplicate_usable(
        crash_lists.decode(Dataset(spark, data_dir).crash_responses)
    )
    return crash_lists.parse_records(usable_responses, "response_id")


CRASH_RECORDS_EXPLODE_SQL = f"WITH {sql.FETCHED_CRASHES_CTE} SELECT {sql.CRASH_COLUMNS}, response_id FROM fetched_crashes"


def case_date_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the crash date from every successful case lookup."""
    return case_details.extract_case_dates(
        case_details.decode(Dataset(spark, data_dir).detail_responses)
    ).distinct()


CASE_DATE_EXTRACT_SQL = f"""
WITH {sql.DETAIL_CALLS_CTE}
SELECT site_id, state_case, case_year, fetched_at, response_id, year, month, day FROM answers"""


def ozone_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every usable sensor page into one row per daily summary."""
    pages = deduplicate_usable(
        sensor_pages.decode(Dataset(spark, data_dir).sensor_responses)
    )
    return sensor_pages.explode_readings(pages, "response_id")


OZONE_FLATTEN_SQL = f"WITH {sql.FETCHED_OZONE_CTE} SELECT {sql.OZONE_COLUMNS}, response_id FROM fetched_ozone"


def ozone_in_ppm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ozone readings converted to parts per million."""
    return sensor_pages.convert_to_ppm(Dataset(spark, data_dir).ozone)


OZONE_IN_PPM_SQL = """
SELECT sensor_id, datetime, mean_values / per_ppm AS mean_values, minimum_value / per_ppm AS minimum_value,
       maximum_value / per_ppm AS maximum_value, name, 'ppm' AS units, reported_units
FROM ozone JOIN (VALUES ('ppm', 1), ('ppb', 1000), ('µg/m³', 1962)) AS scales (reported_units, per_ppm)
  ON ozone.units = reported_units
WHERE name = 'o3'"""
