"""How long containers stay in the terminal and with customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    percentile,
    percentile_approx,
    product,
    when,
)

from boxclock.functions.numbers import rounded_ratio, usd_sum
from boxclock.layers.charges import TARIFF_KEY

STANDARD_TYPES = ("20DC", "40DC", "40HC", "40RF")


def profile_charges(charges: DataFrame) -> DataFrame:
    """Summarize total and open cycle counts, amounts and durations by charge type."""
    return charges.groupBy("charge_type").agg(
        expr("count(*) AS cycles"),
        expr("count_if(is_open) AS still_open"),
        expr("count_if(charge_usd > 0) AS over_free_time"),
        usd_sum().alias("total_usd"),
        rounded_ratio("sum(charge_days)", "count(*)", 10, 2).alias("avg_days"),
        expr("min(charge_days) AS min_days"),
        expr("max(charge_days) AS max_days"),
        expr("max(as_of_date) AS as_of_date"),
    )


def median_days(
    charges: DataFrame, container_types: Sequence[str] = STANDARD_TYPES
) -> DataFrame:
    """Compute the exact median days of closed charges by port and charge type, pivoted by container type.

    Medians use pre-aggregated counts per duration, so memory per group scales with distinct durations, not row count.
    """
    median_exprs = (
        percentile(
            when(col("container_type") == container_type, col("charge_days")),
            0.5,
            col("count"),
        )
        .cast("decimal(12,1)")
        .alias(f"median_{container_type.lower()}")
        for container_type in container_types
    )
    duration_counts = (
        charges.filter("NOT is_open")
        .groupBy("port_code", *TARIFF_KEY, "charge_days")
        .count()
    )
    return duration_counts.groupBy("port_code", "charge_type").agg(
        F.sum("count").alias("closed_charges"), *median_exprs
    )


def approx_percentiles(charges: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p90 and p99 of closed charge durations by port and charge type.

    The rank error is at most ``1 / accuracy``.
    """
    return (
        charges.filter("NOT is_open")
        .groupBy("port_code", "charge_type")
        .agg(
            expr("count(*) AS closed_charges"),
            percentile_approx("charge_days", [0.5, 0.9, 0.99], accuracy).alias("days"),
        )
        .selectExpr(
            "* EXCEPT (days)",
            "days[0] AS p50_days",
            "days[1] AS p90_days",
            "days[2] AS p99_days",
        )
    )


def survival_curve(
    charges: DataFrame, group_columns: Sequence[str] = TARIFF_KEY
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of charge periods still open after each observed duration.

    Open periods are right-censored: they count as at risk for their elapsed duration, and never as ended.
    """
    window = Window.partitionBy(*group_columns)
    return (
        charges.groupBy(*group_columns, col("charge_days").alias("day_no"))
        .agg(
            expr("count_if(NOT is_open) AS ended"),
            expr("count_if(is_open) AS still_open"),
        )
        .withColumn(
            "at_risk",
            F.sum(expr("ended + still_open")).over(window.orderBy(desc("day_no"))),
        )
        .withColumn(
            "share_remaining",
            product(expr("1 - ended / at_risk")).over(window.orderBy("day_no")),
        )
        .select(
            *group_columns,
            "day_no",
            "at_risk",
            "ended",
            "still_open",
            "share_remaining",
        )
    )
