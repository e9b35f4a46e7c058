"""Strict parsing of JSON bodies and numeric strings in API responses."""

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The JSON wrapper's field names are randomized per process so that a response body cannot spoof the wrapper.
_ITEMS, _END_MARK = (
    f"{name}_{secrets.token_hex(8)}" for name in ("items", "end_of_body")
)

INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
DECIMAL_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return get(transform(array(value), func), 0)


def parse_json_object(body: Column, fields_ddl: str) -> Column:
    """Parse ``body`` into a struct defined by ``fields_ddl``. Return null unless it is exactly one JSON object.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the body in an
    array, followed by a sentinel, detects trailing content in the same pass. Spark reports syntax
    errors and type mismatches the same way, so the rare corrupt record is parsed again to check
    only its syntax; a field with a type mismatch just becomes null.
    """
    wrapped_json = concat(
        lit(f'{{"{_ITEMS}":['), body, lit(f',{{"{_END_MARK}":true}}]}}')
    )

    def parse(*field_defs: str) -> Column:
        item_ddl = ", ".join((*field_defs, f"{_END_MARK} boolean"))
        return from_json(
            wrapped_json,
            f"{_ITEMS} array<struct<{item_ddl}>>, fault string",
            _STRICT_JSON_OPTIONS,
        )

    def extract_single_object(parsed: Column) -> Column:
        is_single_object = (size(parsed[_ITEMS]) == 2) & get(parsed[_ITEMS], 1)[
            _END_MARK
        ]
        is_well_formed = parsed["fault"].isNull() | parse()["fault"].isNull()
        return when(
            is_single_object & is_well_formed,
            get(parsed[_ITEMS], 0).dropFields(_END_MARK),
        )

    return evaluate_once(parse(fields_ddl), extract_single_object)


def read_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint. Return null for anything else."""
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def read_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double. A plain cast would also accept ``NaN`` or ``1d``."""
    number = text.try_cast("double")
    return when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z") & (F.abs(number) < float("inf")), number
    )
