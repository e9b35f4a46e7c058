"""Test data builders and result comparison helpers. All rows and payloads built here are synthetic."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadlens import schemas
from roadlens.operators.rows import create_local_dataframe

# Daylight saving time starts on this day in the test session's time zone, skipping from 02:00 to 03:00.
BASE_TIMESTAMP = datetime(2025, 3, 9, 1, 30)


def at(seconds):
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def weather_row(site_id, date, precip, high=70.0, low=50.0, snow=0.0):
    return (site_id, date, 33.75, -84.5, high, low, precip, precip, snow)


def ozone_row(sensor_id, date, mean, name="o3", units="ppm"):
    return (sensor_id, date, mean, -0.01, 0.08, name, units)


def crash_row(
    site_id,
    state_case,
    year=2022,
    fatals=1,
    vehicles=1,
    road="Main St",
    latitude=33.75,
    longitude=-84.5,
):
    return (
        site_id,
        state_case,
        "Testville",
        "Test County",
        year,
        fatals,
        latitude,
        longitude,
        "Testland",
        vehicles,
        road,
    )


def weather_body(precip_by_day, **extra):
    days = (
        list(precip_by_day.items())
        if isinstance(precip_by_day, dict)
        else precip_by_day
    )
    daily = {
        "time": [day for day, _ in days],
        "temperature_2m_max": [70] * len(days),
        "temperature_2m_min": [50.0] * len(days),
        "precipitation_sum": [amount for _, amount in days],
        "rain_sum": [amount for _, amount in days],
        "snowfall_sum": [0] * len(days),
    }
    daily |= extra.pop("daily", {})
    return json.dumps(
        {"latitude": 33.75, "longitude": -84.5, "daily": daily, **extra}, indent=1
    )


def crash_record(state_case, year=2022, **fields):
    names = {
        "STATENAME": "Testland",
        "COUNTYNAME": "Test County",
        "CITYNAME": "Testville",
        "TWAY_ID": "Main St",
    }
    location = {"STATE": "13", "COUNTY": 121, "LATITUDE": "33.75", "LONGITUD": -84.5}
    return {
        "ST_CASE": state_case,
        "CaseYear": year,
        "FATALS": "1",
        "TOTALVEHICLES": 1,
        **names,
        **location,
        **fields,
    }


def crash_body(*records):
    return json.dumps({"Count": len(records), "Results": [list(records)]})


def detail_body(year, month, day, count=1):
    return json.dumps(
        {
            "Count": count,
            "Results": [
                [{"CrashResultSet": {"YEAR": year, "MONTH": month, "DAY": day}}]
            ],
        }
    )


UNRELEASED_BODY = '{"Count": 0, "Results": []}'


def sensor_result(day, value, name="o3", units="ppm", time="00:00:00-05:00"):
    return {
        "value": value,
        "period": {"datetime_from": {"local": f"{day}T{time}"}},
        "summary": {"min": 0.0, "max": 0.09},
        "parameter": {"name": name, "units": units},
    }


def weather_response(response_id, site_id, body, second=0, status=200):
    return (
        response_id,
        site_id,
        33.8,
        -84.4,
        "2022-03-15",
        "2023-03-15",
        at(second),
        status,
        body,
    )


def crash_response(response_id, site_id, body, second=0, status=200, page=1):
    return (response_id, site_id, 13, 121, 2022, 2025, page, at(second), status, body)


def detail_response(
    response_id, site_id, state_case, body, second=0, status=200, year=2022
):
    return (response_id, site_id, 13, year, state_case, at(second), status, body)


def sensor_response(
    response_id, sensor_id, results, second=0, status=200, page=3, size=1000
):
    return (response_id, sensor_id, page, size, at(second), status, results)


def make_dataframe(spark, schema, rows):
    return create_local_dataframe(spark, rows, schema.ddl)


def write_rows(path, schema, rows):
    records = [dict(zip(schema.columns, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schema.ddl))
    )
    pq.write_table(table, path, row_group_size=1000)


def write_tables(folder, **tables):
    """Write all ten input tables, empty where no rows are given, and return the folder."""
    for schema in schemas.ALL_TABLES:
        write_rows(
            f"{folder}/{schema.name}.parquet", schema, tables.get(schema.name, [])
        )
    return str(folder)


def run_sql(folder, statement):
    """Run a DuckDB query against the tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for schema in schemas.ALL_TABLES:
            connection.read_parquet(f"{folder}/{schema.name}.parquet").create_view(
                schema.name
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a canonical order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = (
        [tuple(row.values()) for row in result.to_pylist()]
        if isinstance(result, pa.Table)
        else list(result)
    )

    def sort_key(value):
        return (
            value is None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def local_path(location):
    return Path(location.removeprefix("file:"))


def data_files(location):
    files = sorted(local_path(location).rglob("*.parquet"))
    assert files, f"no data files under {location}"
    return files
