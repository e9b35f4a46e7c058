"""Pagination of a sensor's daily history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    row_number,
    transform,
)

from roadlens.functions.dates import in_study_window
from roadlens.operators.rows import last_per_key
from roadlens.sources import sensor_pages
from roadlens.sources.responses import FETCH_ORDER, filter_usable
from roadlens.sources.sensor_pages import DEFAULT_PAGE, Page


def get_history_page(responses: DataFrame, page: Page = DEFAULT_PAGE) -> DataFrame:
    """Return one page of each sensor's full collected history, paginated in date order.

    Days are deduplicated first, so each sensor's window partition has at most one row per calendar day.
    """
    history = (
        sensor_pages.explode_readings(filter_usable(sensor_pages.decode(responses)))
        .filter(col("datetime").isNotNull())
        .groupBy("sensor_id", "datetime")
        .agg(F.max("mean_values").alias("mean_values"))
    )
    position = (
        row_number()
        .over(Window.partitionBy("sensor_id").orderBy("datetime"))
        .cast("bigint")
    )
    last_position = page.number * page.size
    return history.select(
        "sensor_id", "datetime", position.alias("position"), "mean_values"
    ).filter(col("position").between(last_position - page.size + 1, last_position))


def flag_relevant_pages(responses: DataFrame, run_date: str) -> DataFrame:
    """Return each page's date range and whether it has any days in the run's weather window.

    Each response is summarised map-side, so the result arrays are never shuffled.
    """
    days = col("days")
    window_days = array_size(
        array_distinct(F.filter(days, lambda day: in_study_window(day, run_date)))
    )
    summaries = (
        filter_usable(sensor_pages.decode(responses))
        .withColumn("days", transform("payload", sensor_pages.result_day))
        .select(
            *sensor_pages.REQUEST,
            *FETCH_ORDER,
            array_size(days).cast("bigint").alias("result_count"),
            array_min(days).alias("first_day"),
            array_max(days).alias("last_day"),
            window_days.cast("bigint").alias("window_days"),
        )
    )
    latest_summaries = last_per_key(summaries, sensor_pages.REQUEST, FETCH_ORDER).drop(
        *FETCH_ORDER
    )
    return latest_summaries.withColumn("relevant", col("window_days") > 0)
