"""Queries for the six reporting views over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import views
from roadlens.queries import definitions as sql
from roadlens.sources.dataset import Dataset

_CRASH = "city, county, state, fatals, road_occurred, vehicles"
_WEATHER = "temp_max_f, temp_min_f, precip_sum, rain_sum, snowfall_sum"
_OZONE = "mean_ozone_ppm, min_ozone_ppm, max_ozone_ppm"


def _evaluate_weather_view(name: str, data: Dataset) -> DataFrame:
    return views.evaluate(
        name,
        weather=data.weather,
        crashes=data.crashes,
        case_specifics=data.case_specifics,
    )


def _evaluate_ozone_view(name: str, data: Dataset) -> DataFrame:
    return views.evaluate(
        name,
        sites=data.sites,
        ozone=data.ozone,
        crashes=data.crashes,
        case_specifics=data.case_specifics,
    )


def crash_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join crashes with a known date to their site's weather on that date."""
    return _evaluate_weather_view("crash_weather", Dataset(spark, data_dir))


CRASH_WEATHER_SQL = f"""
SELECT site_id, state_case, date, {_CRASH}, {_WEATHER}
FROM {sql.join_crashes_sql("weather", "date")} WHERE state_case IS NOT NULL"""


def weather_crashes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join weather rows to crashes by site and date. Crash columns are null on days without crashes."""
    return _evaluate_weather_view("weather_crashes_by_day", Dataset(spark, data_dir))


WEATHER_CRASHES_BY_DAY_SQL = f"""
SELECT site_id, date, {_WEATHER}, state_case, {_CRASH} FROM {sql.join_crashes_sql("weather", "date")}"""


def crashes_precip_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: crash frequency and severity by site and precipitation bucket, highest first."""
    return _evaluate_weather_view("crashes_precip_freq", Dataset(spark, data_dir))


CRASHES_PRECIP_FREQ_SQL = sql.precip_frequency_sql()


def crash_ozone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join crashes with a known date to their site's sensor readings on that date."""
    return _evaluate_ozone_view("crash_ozone", Dataset(spark, data_dir))


CRASH_OZONE_SQL = f"""
SELECT site_id, state_case, datetime, {_CRASH}, {_OZONE}
FROM {sql.join_crashes_sql(sql.site_readings_sql(), "datetime")} WHERE state_case IS NOT NULL"""


def ozone_crashes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join ozone rows to crashes by site and date. Crash columns are null on days without crashes."""
    return _evaluate_ozone_view("ozone_crashes_by_day", Dataset(spark, data_dir))


OZONE_CRASHES_BY_DAY_SQL = f"""
SELECT site_id, datetime, {_OZONE}, state_case, {_CRASH} FROM {sql.join_crashes_sql(sql.site_readings_sql(), "datetime")}"""


def crashes_ozone_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crash frequency and severity by site and ozone bucket, highest first."""
    return _evaluate_ozone_view("crashes_ozone_freq", Dataset(spark, data_dir))


CRASHES_OZONE_FREQ_SQL = sql.ozone_frequency_sql()
