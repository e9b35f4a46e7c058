"""Helpers for road names, which the crash service returns with inconsistent case and spacing."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, trim, upper, when


def road_name(text: Column | str) -> Column:
    """Normalize a road name by trimming, uppercasing and collapsing repeated spaces. Return null if it is blank."""
    trimmed = trim(text)
    return when(trimmed != "", upper(regexp_replace(trimmed, " {2,}", " ")))


def is_numbered_route(text: Column) -> Column:
    """Check whether a name contains a route number such as ``SR-12`` or ``I-85``, indicating a high-speed road."""
    return text.rlike(r"[A-Za-z]-[0-9]")
