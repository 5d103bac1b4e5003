"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Matches a daily event file name and captures its date.
EVENT_FILE_PATTERN = r"events_((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.csv"

_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")


def date_literal(value: date | None) -> Column:
    """Return a date literal, or a typed null for ``None``."""
    return expr(f"DATE '{value}'" if value else "CAST(NULL AS date)")


def date_key(date_col: str) -> Column:
    """Return the date as a yyyyMMdd integer. Uses arithmetic, which is much cheaper than formatting."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def year_month(date_col: str) -> Column:
    """Format the date as yyyy-MM."""
    return expr(f"left(CAST(CAST({date_col} AS date) AS string), 7)")


def month_index(month_col: str) -> Column:
    """Convert a yyyy-MM month to an index that is consecutive across year boundaries."""
    return expr(
        f"CAST(left({month_col}, 4) AS int) * 12 + CAST(right({month_col}, 2) AS int)"
    )


def _elapsed_units_sql(unit: str, timestamp_col: str) -> str:
    return f"(CAST({timestamp_col} - TIMESTAMP_NTZ '0001-01-01' AS bigint) DIV {_SECONDS_PER_UNIT[unit]})"


def second_index(timestamp_col: str) -> Column:
    """Return the number of whole seconds since 0001-01-01."""
    return expr(_elapsed_units_sql("second", timestamp_col))


def count_time_boundaries(unit: str, start: str, end: str) -> Column:
    """Return the signed number of second, minute or hour boundaries crossed.

    For example, 10:59 to 11:00 crosses one hour boundary, while 10:00 to 10:59 crosses none.
    """
    return expr(f"{_elapsed_units_sql(unit, end)} - {_elapsed_units_sql(unit, start)}")


def parse_file_date(file_name: str) -> Column:
    """Parse the date from a daily event file name; null if the name does not match or the date is invalid."""
    return expr(
        rf"try_cast(regexp_extract({file_name}, r'\A{EVENT_FILE_PATTERN}\z', 1) AS date)"
    )
