"""Clean and parse raw text from source files. Unparseable values become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The only accepted format for each type. A plain cast would also accept '2026-1' or '1e3'.
_TYPE_PATTERNS = {
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "int": r"\d{1,9}",
    "decimal(10,2)": r"\d{1,8}(\.\d\d?)?",
}


def clean_text(text: str) -> Column:
    """Trim spaces and convert empty strings to null."""
    return expr(f"nullif(trim({text}), '')")


def clean_code(text: str) -> Column:
    """Trim spaces, upper-case and convert empty strings to null."""
    return expr(f"upper(nullif(trim({text}), ''))")


def parse_as_type(text: str, sql_type: str) -> Column:
    """Cast trimmed text to ``sql_type``; null unless it is a valid value in the accepted format."""
    return expr(
        rf"IF(trim({text}) RLIKE r'\A{_TYPE_PATTERNS[sql_type]}\z', try_cast(trim({text}) AS {sql_type}), NULL)"
    )


def total_length(*texts: str) -> Column:
    """Return the total length of ``texts`` in code points, counting nulls as 0."""
    return expr(" + ".join(f"coalesce(length({text}), 0L)" for text in texts))
