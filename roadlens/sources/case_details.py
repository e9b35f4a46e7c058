"""Parsing for the crash API's case detail lookups, the only source of a crash's month and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, struct, when

from roadlens import schemas
from roadlens.functions.dates import two_digits
from roadlens.functions.payloads import evaluate_once, parse_json_object, read_integer
from roadlens.operators.rows import first_per_key
from roadlens.sources.responses import FETCH_ORDER, decode_and_validate, filter_usable

SOURCE = "detail"
REQUEST = ["site_id", "state_case", "case_year"]

# Rate limit: minimum interval between lookups, shared across all sites, to avoid overloading the API.
PAUSE_SECONDS = 3

_PAYLOAD_SCHEMA = "Count bigint, Results array<array<struct<CrashResultSet: struct<YEAR: string, MONTH: string, DAY: string>>>>"


def _extract_count_and_date(body: Column) -> Column:
    crash = get(get(body["Results"], 0), 0)["CrashResultSet"]
    date_parts = (
        read_integer(crash[field]).alias(field.lower())
        for field in ("YEAR", "MONTH", "DAY")
    )
    return when(body.isNotNull(), struct(body["Count"].alias("cases"), *date_parts))


def decode(responses: DataFrame) -> DataFrame:
    """Decode lookup responses, requiring exactly one case with an integer year, month and day."""
    reject_rules = {
        "not_available": expr("payload.cases IS DISTINCT FROM 1"),
        "bad_shape": expr(
            "payload.year IS NULL OR payload.month IS NULL OR payload.day IS NULL"
        ),
    }
    return decode_and_validate(
        responses,
        evaluate_once(
            parse_json_object(col("body"), _PAYLOAD_SCHEMA), _extract_count_and_date
        ),
        reject_rules,
    )


def is_unreleased() -> Column:
    """Check whether a decoded response reports zero cases, meaning the case is not yet published."""
    return col("payload.cases").eqNullSafe(0)


def extract_case_dates(decoded_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return successful lookups with ``year`` and zero-padded ``month`` and ``day``. Dates are not validated."""
    padded_parts = (
        two_digits(col(f"payload.{part}")).alias(part) for part in ("month", "day")
    )
    return filter_usable(decoded_df).select(
        *REQUEST, *FETCH_ORDER, "payload.year", *padded_parts, *extra_columns
    )


def get_first_lookup_per_case(lookups: DataFrame) -> DataFrame:
    """Return one cache row per site and case number: the first successful lookup by case year, then fetch order."""
    return first_per_key(lookups, schemas.CASE_KEY, ["case_year", *FETCH_ORDER]).select(
        *schemas.CASE_SPECIFICS.columns
    )
