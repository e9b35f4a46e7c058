"""Date and timestamp helpers, independent of the session time zone. Tables store dates as ``YYYY-MM-DD`` strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    day,
    expr,
    floor,
    format_string,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    substring,
    to_date,
    unix_date,
    weekday,
    when,
    year,
)

# Crash records are published years late, so a run covers the year ending two years before the run date.
WINDOW_START_YEARS = 3
WINDOW_END_YEARS = 2

# Builds a date string from the year, month and day columns; null if any part is null. It is never
# parsed, so an invalid date goes unmatched instead of failing the job.
CASE_DATE_SQL = "concat(string(year), '-', month, '-', day)"


def case_date() -> Column:
    return expr(CASE_DATE_SQL)


def two_digits(number: Column) -> Column:
    """Zero-pad an integer to at least two characters. Unlike ``lpad``, this never truncates longer values."""
    text = number.cast("string")
    return when(number.between(0, 9), concat(lit("0"), text)).otherwise(text)


def is_real_day(text: Column) -> Column:
    """Check whether the string is a valid calendar date in ``YYYY-MM-DD`` format."""
    return text.try_cast("date").isNotNull() & text.rlike(
        r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    )


def local_date(iso_timestamp: Column) -> Column:
    """Extract the date from a local ISO timestamp string without time zone conversion."""
    return substring(iso_timestamp, 1, 10)


def year_month(date_col: Column | str) -> Column:
    return substring(date_col, 1, 7)


def epoch_day(date_col: Column | str) -> Column:
    """Convert a valid date to days since 1970-01-01, for range frames and gap calculations."""
    return unix_date(to_date(date_col))


def format_epoch_day(number: Column | str) -> Column:
    """Format an ``epoch_day`` value as ``YYYY-MM-DD``."""
    return date_from_unix_date(number).cast("string")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per calendar month, with January at 0 modulo 12."""
    return (
        substring(date_col, 1, 4).try_cast("int") * 12
        + substring(date_col, 6, 2).try_cast("int")
        - 1
    )


def format_month_index(number: Column) -> Column:
    """Format a ``month_index`` value as ``YYYY-MM``."""
    return format_string("%04d-%02d", floor(number / 12), number % 12 + 1)


def is_weekend(date_col: Column) -> Column:
    return weekday(date_col) >= 5


def years_before(run_date: Column, years: int) -> Column:
    """Subtract ``years`` from the date and return a string. 29 February becomes the 28th in non-leap years."""
    return add_months(run_date.cast("date"), -12 * years).cast("string")


def study_window(run_date: Column) -> tuple[Column, Column]:
    """Return the inclusive start and end dates for a run's weather requests."""
    return years_before(run_date, WINDOW_START_YEARS), years_before(
        run_date, WINDOW_END_YEARS
    )


def in_study_window(date_col: Column, run_date: str) -> Column:
    """Check whether a date is in the study window. Constant-folded bounds allow filter pushdown on stored columns."""
    return date_col.between(*study_window(lit(run_date)))


def case_years(run_date: Column) -> tuple[Column, Column]:
    """Return the inclusive start and end case years for a run's crash requests."""
    run_year = year(run_date.cast("date")).cast("bigint")
    return run_year - WINDOW_START_YEARS, run_year


def hour_start(instant: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour. ``date_trunc`` would convert through the session time zone."""
    return make_timestamp_ntz(
        year(instant), month(instant), day(instant), hour(instant), lit(0), lit(0)
    )


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal that can be compared with the difference between two timestamps."""
    return expr(f"INTERVAL {seconds} SECONDS")
