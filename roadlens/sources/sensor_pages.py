"""Parsing for the air quality API's paginated daily sensor summaries, which are ordered oldest first."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from roadlens.functions.dates import in_study_window, local_date
from roadlens.functions.payloads import parse_json_object
from roadlens.sources.responses import decode_and_validate

SOURCE = "sensor"
REQUEST = ["sensor_id", "page_size", "page"]

# Equivalent of 1 ppm of ozone in each unit. Mass concentration assumes 25 degrees Celsius and 1 atm.
UNITS_PER_PPM = {"ppm": 1.0, "ppb": 1000.0, "µg/m³": 1962.0}

_RAW_PAYLOAD_SCHEMA = (
    "results array<struct<value: double, "
    "period: struct<datetime_from: struct<local: string>, datetimeFrom: struct<local: string>>, "
    "summary: struct<min: double, max: double>, parameter: struct<name: string, units: string>>>"
)


@dataclass(frozen=True)
class Page:
    """A page of a sensor's history, numbered from 1."""

    number: int
    size: int

    def __post_init__(self):
        if self.number < 1 or self.size < 1:
            raise ValueError(
                f"Page number and size must be at least 1, not {self.number} and {self.size}"
            )

    def asked(self, responses: DataFrame) -> DataFrame:
        return responses.filter(
            (col("page") == self.number) & (col("page_size") == self.size)
        )

    def ozone_rows(self, usable_df: DataFrame) -> DataFrame:
        return explode_readings(usable_df)


@dataclass(frozen=True)
class PagesInWindow:
    """An alternative to a fixed ``Page`` that selects every page with a reading in the run's weather window."""

    run_date: str
    size: int

    def asked(self, responses: DataFrame) -> DataFrame:
        return responses.filter((col("page") >= 1) & (col("page_size") == self.size))

    def ozone_rows(self, usable_df: DataFrame) -> DataFrame:
        """Return all rows from pages with a reading in the window, deduplicated because pages may overlap."""
        overlaps_window = exists(
            "payload", lambda result: in_study_window(result_day(result), self.run_date)
        )
        return explode_readings(usable_df.filter(overlaps_window)).distinct()


DEFAULT_PAGE = Page(3, 1000)


def parse_results(body: Column) -> Column:
    """Parse a raw body into the stored ``results`` format, accepting ``datetime_from`` or ``datetimeFrom``."""

    def normalize_period(result: Column) -> Column:
        start = coalesce(
            result["period"]["datetime_from"], result["period"]["datetimeFrom"]
        )
        return result.withField("period", struct(start.alias("datetime_from")))

    return transform(
        parse_json_object(body, _RAW_PAYLOAD_SCHEMA)["results"], normalize_period
    )


def decode(responses: DataFrame) -> DataFrame:
    """Decode responses and serialize ``results`` to ``body`` for quarantine. Results may be empty but not null."""
    return (
        decode_and_validate(responses, col("results"), {})
        .withColumn("body", to_json("results"))
        .drop("results")
    )


def result_day(result: Column) -> Column:
    return local_date(result["period"]["datetime_from"]["local"])


def explode_readings(usable_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode to one ozone table row per result, preserving the reported pollutant and units.

    ``extra_columns`` are passed through and may include any response column or ``position``.
    """
    return usable_df.select(
        "*", posexplode("payload").alias("position", "result")
    ).select(
        "sensor_id",
        result_day(col("result")).alias("datetime"),
        col("result.value").alias("mean_values"),
        col("result.summary.min").alias("minimum_value"),
        col("result.summary.max").alias("maximum_value"),
        "result.parameter.name",
        "result.parameter.units",
        *extra_columns,
    )


def is_ozone_in_ppm() -> Column:
    """Check whether an ozone table row measures ozone in ppm. Evaluates to null if unknown."""
    return (col("name") == "o3") & (col("units") == "ppm")


def convert_to_ppm(ozone: DataFrame) -> DataFrame:
    """Filter to ozone readings in supported units and convert them to ppm, adding ``reported_units``.

    The views assume all values are in ppm and the studies skip other units; both accept this result as input.
    """
    units_per_ppm = coalesce(
        *(
            when(col("units") == units, factor)
            for units, factor in UNITS_PER_PPM.items()
        )
    )
    ppm_columns = {
        column: col(column) / units_per_ppm
        for column in ("mean_values", "minimum_value", "maximum_value")
    }
    convertible_df = ozone.filter(
        (col("name") == "o3") & col("units").isin(list(UNITS_PER_PPM))
    )
    return convertible_df.withColumns(
        {**ppm_columns, "units": lit("ppm"), "reported_units": col("units")}
    )
