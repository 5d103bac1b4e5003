"""Estimate the final cost of each open charge.

A charge stays open for one of two reasons: the container is still out, or it moved and the closing
scan was lost. In the first case the charge will keep accruing; in the second it is already overstated.

Every duration observed in closed charges of similar customers is a candidate outcome. It is weighted by
the likelihood of the container's next sighting, or the lack of one. The distribution of *turnaround*
times, from the end of a charge to the start of the next trip, is also estimated from closed charges.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    expr,
    least,
    lit,
    ln,
    sequence,
    to_date,
    try_divide,
    when,
)

from boxclock.layers.charges import calculate_charges, with_tariff_price
from boxclock.layers.cycles import build_trips, validate_cycles
from boxclock.models.effects import fit_effects
from boxclock.operators.lookups import Salting, lookup
from boxclock.operators.ordering import with_next_row
from boxclock.sources.folders import materialize

# A customer is flagged as slow if its mean log duration exceeds the overall mean by this much.
_SLOW_EFFECT = 0.25
# Smoothing pseudo-count, so that unobserved turnaround times keep a nonzero weight.
_UNSEEN_TURNAROUND = 0.01
# The share of containers that are never seen again after a trip.
_RETIRED_SHARE = 0.002
# Cap on the censoring weight for durations that few charges are old enough to have reached.
_MAX_CENSORING_WEIGHT = 5

_CHARGE_KEY = ("container_no", "booking_ref", "charge_type")
# The columns that determine a projection. Their cardinality is bounded by the calendar and tariff, not by fleet size.
_CASE_KEY = (
    "charge_type",
    "container_type",
    "is_slow",
    "is_pool",
    "seen_since",
    "known_days",
)


def with_next_sighting(trips: DataFrame) -> DataFrame:
    """Add ``next_seen``, the start date of the container's next trip if it is on a later day, and ``is_pool``.

    A container cannot be on two trips at once. If a container number's completed cycles total more days than
    they span, the number is shared by multiple containers, so a later sighting is uninformative.
    """
    busy_days = (
        "sum(IF(disc_ts <= gtin_ts, datediff(to_date(gtin_ts), to_date(disc_ts)), 0))"
    )
    span_days = "datediff(to_date(max(last_event_ts)), to_date(min(disc_ts)))"
    pools = (
        trips.groupBy("container_no")
        .agg(expr(f"{busy_days} > {span_days} AS is_pool"))
        .filter("is_pool")
    )
    with_next = with_next_row(
        trips,
        "container_no",
        ["last_event_ts", "booking_ref"],
        carried=["first_event_ts"],
    )
    flagged = lookup(
        with_next, pools, "container_no", salting=Salting(trips, "booking_ref")
    ).fillna({"is_pool": False})
    next_trip_date = to_date("next_row.first_event_ts")
    has_later_trip = ~col("is_pool") & (next_trip_date > to_date("last_event_ts"))
    return flagged.withColumn("next_seen", when(has_later_trip, next_trip_date))


def project_open_charges(
    trips: DataFrame, as_of: date | None, bands: DataFrame
) -> DataFrame:
    """Return each open charge with the probability that its closing scan was lost and its estimated final cost.

    ``projected_usd`` is the median outcome, the best estimate for a single charge. ``expected_usd`` is the
    mean and should be used for totals. With no closed charges to train on, both equal the accrued amount.
    """
    charges = materialize(
        calculate_charges(
            validate_cycles(with_next_sighting(trips), as_of), bands
        ).selectExpr(
            *_CHARGE_KEY,
            *("container_type", "customer_id", "port_code", "is_pool"),
            *("start_date", "charge_days", "charge_usd", "is_open"),
            "datediff(as_of_date, start_date) + 1 AS age",
            "next_seen IS NOT NULL AS seen_since",
            "coalesce(datediff(next_seen, start_date) + 1, charge_days) AS known_days",
        )
    )
    flagged = _with_slow_flag(charges)
    open_charges = materialize(flagged.filter("is_open"))
    outcomes = _build_weighted_outcomes(
        open_charges.select(*_CASE_KEY).distinct(), _lengths(flagged), charges
    )
    projections = _aggregate_outcomes(
        with_tariff_price(outcomes, bands, days="final_days", name="usd")
    )
    return lookup(open_charges, projections, _CASE_KEY).selectExpr(
        *_CHARGE_KEY,
        *(
            "customer_id",
            "port_code",
            "start_date",
            "charge_days",
            "charge_usd AS accrued_usd",
            "seen_since",
        ),
        "IF(seen_since, 1D, coalesce(lost_share, 0D)) AS lost_scan_probability",
        "IF(lost_scan_probability > 0.5, 'lost scan', 'still out') AS assessment",
        *(
            f"CAST(coalesce({name}, charge_usd) AS decimal(12,2)) AS {name}"
            for name in (
                "usd_if_scan_lost",
                "usd_if_still_out",
                "projected_usd",
                "expected_usd",
            )
        ),
    )


def backtest(
    known_facts: DataFrame,
    as_of: date | None,
    bands: DataFrame,
    final_charges: DataFrame,
) -> DataFrame:
    """Project from ``known_facts`` only and add ``true_usd``, the actual cost of each charge that has since closed."""
    projected = project_open_charges(
        materialize(build_trips(known_facts)), as_of, bands
    )
    actuals = final_charges.filter("NOT is_open").selectExpr(
        *_CHARGE_KEY, "charge_usd AS true_usd"
    )
    return lookup(projected, actuals, _CHARGE_KEY, nulls_match=True).selectExpr(
        *_CHARGE_KEY,
        "accrued_usd",
        "true_usd",
        "double(greatest(projected_usd, 0)) AS projected_usd",
    )


def _with_slow_flag(charges: DataFrame) -> DataFrame:
    keyed = charges.withColumn("account", concat_ws(" ", "customer_id", "charge_type"))
    closed = keyed.filter("NOT is_open").withColumn("log_days", ln("charge_days"))
    model = fit_effects(closed, "log_days", ["charge_type", "account"], default=0.0)
    with_effect = lookup(
        keyed, model.effects["account"], "account", salting=model.salting
    )
    return with_effect.withColumn(
        "is_slow", expr(f"coalesce(effect, 0) > {_SLOW_EFFECT}")
    )


def _lengths(charges: DataFrame) -> DataFrame:
    """Estimate the frequency (``common``) of each duration, by ``charge_type`` and ``is_slow``.

    Long durations are under-counted due to right censoring (few began early enough to have ended), so they
    are upweighted. They are also sparse, so each duration is smoothed over a range of +/-25%.
    """
    keys = ("charge_type", "is_slow")
    stack_expr = (
        "stack(2, charge_days, int(NOT is_open), 0, age, 0, 1) AS (days, ended, aged)"
    )
    by_day = (
        charges.selectExpr(*keys, stack_expr)
        .groupBy(*keys, "days")
        .sum("ended", "aged")
    )
    n_charges = F.sum("sum(aged)").over(Window.partitionBy(*keys))
    n_observable = F.sum("sum(aged)").over(
        Window.partitionBy(*keys).orderBy(desc("days"))
    )
    weight = col("sum(ended)") * least(
        try_divide(n_charges, n_observable), lit(_MAX_CENSORING_WEIGHT)
    )
    exploded = (
        by_day.withColumn("common", weight)
        .filter("common > 0")
        .selectExpr("*", "explode(sequence(-8, 8)) AS step")
    )
    final_days = expr("days + days * step DIV 32 AS final_days")
    return exploded.groupBy(*keys, final_days).agg(expr("sum(common) AS common"))


def _build_weighted_outcomes(
    cases: DataFrame, durations: DataFrame, charges: DataFrame
) -> DataFrame:
    """Expand each case to its possible ``final_days`` values, each with a ``weight`` proportional to its probability."""
    seen_again = charges.filter("seen_since")
    # If a container has started another trip, a charge that is still open must have lost its closing scan.
    loss_rates = seen_again.groupBy("charge_type").agg(
        expr("count_if(is_open) / count(*) AS loss_rate")
    )
    likelihood = f"""CASE WHEN turnaround < 0 THEN IF(seen_since, 0, 1)
                   WHEN seen_since THEN coalesce(turned_around, 0) + {_UNSEEN_TURNAROUND}
                   WHEN is_pool THEN loss_rate
                   ELSE loss_rate * (coalesce(share_slower, 0) + {_RETIRED_SHARE}) END"""
    return (
        cases.join(durations, ["charge_type", "is_slow"])
        .withColumn("turnaround", expr("known_days - final_days"))
        .join(
            _build_turnaround_distribution(seen_again.filter("NOT is_open")),
            ["charge_type", "turnaround"],
            "left",
        )
        .join(loss_rates, "charge_type", "left")
        .withColumn("weight", expr(f"common * {likelihood}"))
        .filter("weight > 0")
    )


def _build_turnaround_distribution(closed_and_seen: DataFrame) -> DataFrame:
    """For each turnaround from 0 days to the observed maximum, return its count and the share that took longer."""
    window_sql = "(PARTITION BY charge_type ORDER BY days)"
    days = expr("known_days - charge_days AS days")
    counts = closed_and_seen.groupBy("charge_type", days).agg(expr("count(*) AS n"))
    return (
        counts.selectExpr(
            "*",
            f"coalesce(lag(days) OVER {window_sql} + 1, 0) AS since_previous",
            f"sum(n) OVER {window_sql} - n AS quicker",
            "sum(n) OVER (PARTITION BY charge_type) AS total",
        )
        .withColumn("turnaround", explode(sequence("since_previous", "days")))
        .selectExpr(
            "charge_type",
            "turnaround",
            "IF(turnaround = days, n, 0) AS turned_around",
            "1 - (quicker + turned_around) / total AS share_slower",
        )
    )


def _aggregate_outcomes(outcomes: DataFrame) -> DataFrame:
    def mean_cost_sql(condition: str) -> str:
        return f"sum(weight * usd) FILTER (WHERE {condition}) / sum(weight) FILTER (WHERE {condition})"

    case_window = Window.partitionBy(*_CASE_KEY)
    reaches_median = 2 * F.sum("weight").over(
        case_window.orderBy("final_days")
    ) >= F.sum("weight").over(case_window)
    return (
        outcomes.withColumn("past_half", reaches_median)
        .groupBy(*_CASE_KEY)
        .agg(
            expr("sum(IF(turnaround >= 0, weight, 0)) / sum(weight) AS lost_share"),
            expr(f"{mean_cost_sql('turnaround >= 0')} AS usd_if_scan_lost"),
            expr(f"{mean_cost_sql('turnaround < 0')} AS usd_if_still_out"),
            expr("min_by(usd, final_days) FILTER (WHERE past_half) AS projected_usd"),
            expr(f"{mean_cost_sql('true')} AS expected_usd"),
        )
    )
