"""Explicit schemas for the reference, stored and response tables. Schemas are never inferred from input."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Schema:
    """A table's name, ordered column types and expected primary key.

    Keys are not enforced on write; ``roadlens.plans.audits`` reports key violations.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    def only(self, *columns: str) -> "Schema":
        """Return this schema projected to the given columns."""
        return Schema(
            self.name, {column: self.types[column] for column in columns}, self.key
        )


WEATHER_MEASURES = (
    "temp_max_f",
    "temp_min_f",
    "precip_sum",
    "rain_sum",
    "snowfall_sum",
)

SITES = Schema(
    "sites",
    {
        "site_id": "bigint",
        "state_code": "bigint",
        "county_code": "bigint",
        "latitude": "double",
        "longitude": "double",
        "sensor_id": "bigint",
    },
    key=("site_id",),
)

SENSORS = Schema(
    "sensors",
    {
        "sensor_id": "bigint",
        "name": "string",
        "units": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("sensor_id",),
)

WEATHER = Schema(
    "weather",
    {
        "site_id": "bigint",
        "date": "string",
        "latitude": "double",
        "longitude": "double",
        **dict.fromkeys(WEATHER_MEASURES, "double"),
    },
    key=("site_id", "date"),
)

CRASHES = Schema(
    "crashes",
    {
        "site_id": "bigint",
        "state_case": "string",
        "city": "string",
        "county": "string",
        "year": "bigint",
        "fatals": "bigint",
        "latitude": "double",
        "longitude": "double",
        "state": "string",
        "vehicles": "bigint",
        "road_occurred": "string",
    },
    key=("site_id", "state_case"),
)

CASE_SPECIFICS = Schema(
    "case_specifics",
    {
        "site_id": "bigint",
        "state_case": "string",
        "year": "bigint",
        "month": "string",
        "day": "string",
    },
    key=("site_id", "state_case"),
)

OZONE = Schema(
    "ozone",
    {
        "sensor_id": "bigint",
        "datetime": "string",
        "mean_values": "double",
        "minimum_value": "double",
        "maximum_value": "double",
        "name": "string",
        "units": "string",
    },
    key=("sensor_id", "datetime"),
)

STORED_TABLES = (WEATHER, CRASHES, CASE_SPECIFICS, OZONE)
# Warehouse tables that the views read from.
CORE_TABLES = (SITES, *STORED_TABLES)

SITE_DAY_KEY = ["site_id", "date"]
CASE_KEY = ["site_id", "state_case"]
# Case numbers are reused across years, so the year is needed to uniquely identify a crash.
CASE_YEAR_KEY = ["site_id", "state_case", "year"]

SENSOR_RESULTS_TYPE = (
    "array<struct<value: double, period: struct<datetime_from: struct<local: string>>, "
    "summary: struct<min: double, max: double>, parameter: struct<name: string, units: string>>>"
)


def _build_response_schema(
    name: str, request_types: dict[str, str], payload_types: dict[str, str]
) -> Schema:
    """Build a schema with one row per API call: request, fetch time, HTTP status (null on timeout) and payload."""
    types = {
        "response_id": "bigint",
        **request_types,
        "fetched_at": "timestamp_ntz",
        "status": "int",
        **payload_types,
    }
    return Schema(name, types, key=("response_id",))


WEATHER_RESPONSES = _build_response_schema(
    "weather_responses",
    {
        "site_id": "bigint",
        "latitude": "double",
        "longitude": "double",
        "start_date": "string",
        "end_date": "string",
    },
    {"body": "string"},
)

CRASH_RESPONSES = _build_response_schema(
    "crash_responses",
    dict.fromkeys(
        ("site_id", "state_code", "county_code", "from_year", "to_year", "page"),
        "bigint",
    ),
    {"body": "string"},
)

DETAIL_RESPONSES = _build_response_schema(
    "detail_responses",
    {
        "site_id": "bigint",
        "state_code": "bigint",
        "case_year": "bigint",
        "state_case": "string",
    },
    {"body": "string"},
)

SENSOR_RESPONSES = _build_response_schema(
    "sensor_responses",
    dict.fromkeys(("sensor_id", "page", "page_size"), "bigint"),
    {"results": SENSOR_RESULTS_TYPE},
)

RESPONSE_TABLES = (
    WEATHER_RESPONSES,
    CRASH_RESPONSES,
    DETAIL_RESPONSES,
    SENSOR_RESPONSES,
)

ALL_TABLES = (*CORE_TABLES, SENSORS, *RESPONSE_TABLES)
