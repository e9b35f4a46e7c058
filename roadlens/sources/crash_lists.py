"""Parsing for the crash API's paginated county crash lists, whose numeric fields may be quoted."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode

from roadlens import schemas
from roadlens.functions.payloads import parse_json_object, read_decimal, read_integer
from roadlens.sources.responses import get_complete_entities, decode_and_validate

SOURCE = "crash"
REQUEST = ["site_id", "page"]

# Maps each output column to its API field name and numeric parser (None for string fields).
RECORD_FIELDS: dict[str, tuple[str, Callable[[Column], Column] | None]] = {
    "city_number": ("CITY", read_integer),
    "city": ("CITYNAME", None),
    "county_number": ("COUNTY", read_integer),
    "county": ("COUNTYNAME", None),
    "year": ("CaseYear", read_integer),
    "fatals": ("FATALS", read_integer),
    "latitude": ("LATITUDE", read_decimal),
    "longitude": ("LONGITUD", read_decimal),
    "state_number": ("STATE", read_integer),
    "state": ("STATENAME", None),
    "state_case": ("ST_CASE", None),
    "vehicles": ("TOTALVEHICLES", read_integer),
    "road_occurred": ("TWAY_ID", None),
    "crossing_road": ("TWAY_ID2", None),
    "vehicle_forms": ("VE_FORMS", read_integer),
}

STORED_COLUMNS = tuple(
    column for column in schemas.CRASHES.columns if column in RECORD_FIELDS
)


def decode(responses: DataFrame, columns: Sequence[str] = STORED_COLUMNS) -> DataFrame:
    """Decode only the record fields that map to ``columns``; the parser skips the rest.

    Fields are read as strings, the only type that accepts both quoted and unquoted numbers.
    """
    fields = ", ".join(f"{RECORD_FIELDS[column][0]}: string" for column in columns)
    return decode_as(responses, f"struct<{fields}>")


def decode_as(responses: DataFrame, record_type: str) -> DataFrame:
    """Decode records as ``record_type``. A response is usable if ``Results`` is an array, even an empty one."""
    payload = parse_json_object(col("body"), f"Results array<array<{record_type}>>")
    return decode_and_validate(
        responses, payload, {"bad_shape": col("payload.Results").isNull()}
    )


def explode_records(usable_df: DataFrame) -> DataFrame:
    """Explode to one row per record, adding ``position`` and ``record``. Only the first inner array holds crashes."""
    return usable_df.select(
        "*", posexplode(get("payload.Results", 0)).alias("position", "record")
    )


def parse_records(
    usable_df: DataFrame, *extra_columns: str, columns: Sequence[str] = STORED_COLUMNS
) -> DataFrame:
    """Return one typed row per record with ``site_id``, ``columns`` and the response's ``extra_columns``."""

    def parse_column(column: str) -> Column:
        field, parser = RECORD_FIELDS[column]
        raw_value = col(f"record.{field}")
        return (parser(raw_value) if parser else raw_value).alias(column)

    return explode_records(usable_df).select(
        "site_id", *map(parse_column, columns), *extra_columns
    )


def get_complete_sites(decoded_df: DataFrame) -> DataFrame:
    """Return the sites that have a usable response for every requested page.

    For other sites, a crash missing from the list may simply be on a page that failed.
    """
    return get_complete_entities(decoded_df, REQUEST)
