"""Build the date dimension, SCD Type 2 container versions and unknown members."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from boxclock.functions.dates import date_key, year_month
from boxclock.operators.merge import apply_scd2_changes
from boxclock.operators.rows import constant_rows, union_by_name
from boxclock.schema import (
    DIM_CONTAINER,
    DIM_DATE,
    REFERENCE_TABLES,
    UNKNOWN,
    UNKNOWN_DATE,
    UNKNOWN_KEY,
    UNKNOWN_MEMBERS,
    UNKNOWN_NAME,
)

CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2027, 12, 31)

_CONTAINER_ATTRIBUTES = ("container_type", "owner_type")

# Unknown members of the date and container dimensions, with values in column order.
_UNKNOWN_DATE_ROW = (
    UNKNOWN_KEY,
    UNKNOWN_DATE,
    1,
    UNKNOWN_NAME,
    False,
    1,
    1,
    UNKNOWN_NAME,
    "1900-01",
    1,
    1900,
)
_UNKNOWN_CONTAINER_ROW = (
    UNKNOWN_KEY,
    UNKNOWN,
    UNKNOWN,
    UNKNOWN,
    1,
    UNKNOWN_DATE,
    None,
    True,
    None,
)


def calendar(
    events: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension from ``start`` through ``end``, plus out-of-range event dates and the unknown member."""
    spark = events.sparkSession
    date_spine = spark.sql(
        f"SELECT explode(sequence(DATE '{start}', DATE '{end}')) AS full_date"
    )
    out_of_range_dates = events.selectExpr("to_date(event_ts) AS full_date").filter(
        f"full_date NOT BETWEEN '{start}' AND '{end}'"
    )
    dates = union_by_name(date_spine, out_of_range_dates.distinct()).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        dayofmonth("full_date").alias("day_of_month"),
        date_format("full_date", "EEEE").alias("day_name"),
        (weekday("full_date") >= 5).alias("is_weekend"),
        weekofyear("full_date").alias("week_of_year"),
        month("full_date").alias("month_no"),
        date_format("full_date", "MMMM").alias("month_name"),
        year_month("full_date").alias("year_month"),
        quarter("full_date").alias("quarter_no"),
        year("full_date").alias("year_no"),
    )
    return union_by_name(
        dates, constant_rows(spark, DIM_DATE.columns, [_UNKNOWN_DATE_ROW])
    )


def with_unknown_member(df: DataFrame, name: str) -> DataFrame:
    """Add the unknown member to the staged rows of a reference table, if one is defined."""
    if name not in UNKNOWN_MEMBERS:
        return df
    return union_by_name(
        df,
        constant_rows(
            df.sparkSession, REFERENCE_TABLES[name].columns, [UNKNOWN_MEMBERS[name]]
        ),
    )


def with_unknown_container(versions: DataFrame) -> DataFrame:
    """Add the unknown member, used for events with no container version in effect at event time."""
    return union_by_name(
        versions,
        constant_rows(
            versions.sparkSession, DIM_CONTAINER.columns, [_UNKNOWN_CONTAINER_ROW]
        ),
    )


def build_initial_versions(containers: DataFrame) -> DataFrame:
    """Build the initial SCD Type 2 version of each staged container."""
    return containers.selectExpr(
        "container_no",
        *_CONTAINER_ATTRIBUTES,
        "effective_date AS valid_from",
        "1 AS version_no",
    )


def apply_container_changes(
    current_versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply staged type or owner changes as SCD Type 2, returning ``current_versions`` and the new versions."""
    scd2_changes = changes.selectExpr(
        "container_no",
        *_CONTAINER_ATTRIBUTES,
        "effective_date AS valid_from",
        "loaded_at AS applied_at",
    )
    return apply_scd2_changes(
        current_versions, scd2_changes, "container_no", _CONTAINER_ATTRIBUTES
    )
