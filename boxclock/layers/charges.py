"""Calculate charges for cycles using progressive tariffs.

A *charge period* is the demurrage interval (discharge to gate-out) or the detention interval (gate-out to return)
of a valid cycle. A *charge* is a charge period whose container type has a tariff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from boxclock.operators.lookups import lookup

DEMURRAGE = "DEMURRAGE"
DETENTION = "DETENTION"
DETENTION_FREE_DAYS = 7

TARIFF_KEY = ("charge_type", "container_type")


def build_charge_periods(cycles: DataFrame) -> DataFrame:
    """Return one row per started charge period.

    Start and end dates are inclusive. Open periods accrue through the as-of date.
    """
    unpivot_sql = (
        f"stack(2, '{DEMURRAGE}', disc_ts, gtot_ts, '{DETENTION}', gtot_ts, gtin_ts)"
    )
    return (
        cycles.filter("issue IS NULL")
        .selectExpr("*", f"{unpivot_sql} AS (charge_type, start_ts, end_ts)")
        .filter("start_ts IS NOT NULL")
        .selectExpr(
            "* EXCEPT (end_ts)",
            "to_date(start_ts) AS start_date",
            "datediff(coalesce(to_date(end_ts), as_of_date), to_date(start_ts)) + 1 AS charge_days",
            "end_ts IS NULL AS is_open",
        )
    )


def price_bands(tiers: DataFrame) -> DataFrame:
    """Convert each tariff's tiers, which may overlap or have gaps, into contiguous, non-overlapping bands.

    A band runs from ``first_day`` through ``last_day`` (null means unbounded) at ``daily_usd``, and
    ``earlier_usd`` is the cumulative cost of all preceding days. A charge period can then be priced with one
    band lookup instead of joining to every tier and re-aggregating. The first band starts at day 0 and is free.
    """
    rate_changes_sql = """
        inline(array(struct(0 AS first_day, 0 AS change),
                     struct(greatest(from_day, 1) AS first_day, rate AS change),
                     struct(to_day + 1 AS first_day, -rate AS change)))"""
    window_sql = f"(PARTITION BY {', '.join(TARIFF_KEY)} ORDER BY first_day)"
    return (
        tiers.selectExpr("*", "IF(to_day < from_day, 0, rate_usd) AS rate")
        .selectExpr(*TARIFF_KEY, rate_changes_sql)
        .filter("first_day IS NOT NULL")
        .repartition(*TARIFF_KEY)
        .groupBy(*TARIFF_KEY, "first_day")
        .agg(expr("CAST(sum(change) AS decimal(14,2)) AS change"))
        .selectExpr(
            *TARIFF_KEY,
            "first_day",
            f"lead(first_day) OVER {window_sql} - 1 AS last_day",
            f"CAST(sum(change) OVER {window_sql} AS decimal(14,2)) AS daily_usd",
            f"CAST(sum(change * first_day) OVER {window_sql} AS decimal(25,2)) AS weighted_changes",
        )
        # Each earlier rate change accrues from its own first day up to the start of this band.
        .selectExpr(
            "* EXCEPT (weighted_changes)",
            "daily_usd * first_day - weighted_changes AS earlier_usd",
        )
    )


def with_tariff_price(
    df: DataFrame, bands: DataFrame, days: str = "charge_days", name: str = "charge_usd"
) -> DataFrame:
    """Add the exact cost of ``days`` days under each row's tariff; null if no tariff matches."""
    range_condition = (
        f"greatest({days}, 0) >= first_day AND (last_day IS NULL OR {days} <= last_day)"
    )
    return lookup(df, bands, TARIFF_KEY, where=range_condition).selectExpr(
        "* EXCEPT (first_day, last_day, daily_usd, earlier_usd)",
        f"CAST(earlier_usd + ({days} - first_day + 1) * daily_usd AS decimal(12,2)) AS {name}",
    )


def calculate_charges(cycles: DataFrame, bands: DataFrame) -> DataFrame:
    """Calculate charges for valid cycles. Periods within free time cost 0; periods without a tariff are dropped."""
    return with_tariff_price(build_charge_periods(cycles), bands).filter(
        "charge_usd IS NOT NULL"
    )
