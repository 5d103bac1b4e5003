"""Helpers for ISO 6346 container numbers: owner code, category letter, serial number and check digit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Each character's index is its ISO 6346 value; multiples of 11 are skipped.
_CHARACTER_VALUES = "0123456789A-BCDEFGHIJK-LMNOPQRSTU-VWXYZ"

STEM_LENGTH = 10


def _check_digit_sql(container_no: str) -> str:
    terms = (
        f"{2**position} * (instr('{_CHARACTER_VALUES}', substring({container_no}, {position + 1}, 1)) - 1)"
        for position in range(STEM_LENGTH)
    )
    return f"({' + '.join(terms)}) % 11 % 10"


def compute_check_digit(container_no: str) -> Column:
    """Compute the check digit from the first ten characters; null unless all are upper-case letters or digits."""
    return expr(
        f"IF({container_no} RLIKE '^[A-Z0-9]{{{STEM_LENGTH}}}', {_check_digit_sql(container_no)}, NULL)"
    )


def is_valid_container_number(container_no: str) -> Column:
    """Validate the format and check digit of an upper-cased container number. The result is never null."""
    format_check = rf"{container_no} RLIKE r'\A[A-Z]{{3}}[UJZ][0-9]{{7}}\z'"
    return expr(
        f"IF({format_check}, ascii(right({container_no}, 1)) - ascii('0') = {_check_digit_sql(container_no)}, false)"
    )


def stem(container_no: str) -> Column:
    """Extract the first ten alphanumeric characters, ignoring all others; null if there are fewer than ten."""
    alphanumeric_sql = f"regexp_replace({container_no}, '[^A-Za-z0-9]', '')"
    return expr(
        f"nullif(regexp_extract({alphanumeric_sql}, '^.{{{STEM_LENGTH}}}', 0), '')"
    )
