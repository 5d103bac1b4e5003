"""Find invalid container numbers in the feed and suggest corrections from the fleet reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from boxclock.functions.container_numbers import (
    compute_check_digit,
    is_valid_container_number,
    stem,
)
from boxclock.operators.lookups import lookup


def validate_numbers(events: DataFrame) -> DataFrame:
    """Return each distinct container number with its event count, expected check digit and validity flag."""
    return (
        events.groupBy("container_no")
        .agg(expr("count(*) AS events"))
        .withColumns(
            {
                "check_digit": compute_check_digit("container_no"),
                "is_valid": is_valid_container_number("container_no"),
            }
        )
    )


def suggest_repairs(events: DataFrame, containers: DataFrame) -> DataFrame:
    """Match each invalid container number to the valid fleet number with the same stem, if there is one."""
    invalid_numbers = (
        validate_numbers(events)
        .filter("NOT is_valid")
        .select("container_no", "events", stem("container_no").alias("stem"))
    )
    fleet_numbers = containers.filter(is_valid_container_number("container_no")).select(
        stem("container_no").alias("stem"),
        col("container_no").alias("suggested_no"),
        "container_type",
    )
    return lookup(invalid_numbers, fleet_numbers, "stem").drop("stem")
