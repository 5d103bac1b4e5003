"""Build import cycles from discharge (DISC), gate-out (GTOT) and empty return (GTIN) events.

A *trip* aggregates all facts for one container and booking. Trips from different batches can be merged,
which lets the stream update them incrementally. A *cycle* is the trip of a known container that has
reached its destination, validated for event order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import datediff, expr

from boxclock.functions.dates import date_literal
from boxclock.operators.ordering import with_row_number
from boxclock.operators.rows import union_by_name
from boxclock.schema import CHARGE_SURROGATE_KEYS, UNKNOWN, UNKNOWN_KEY

NO_DISCHARGE = "no DISC event"
GATE_OUT_BEFORE_DISCHARGE = "GTOT before DISC"
RETURN_BEFORE_GATE_OUT = "GTIN before GTOT"
RETURN_WITHOUT_GATE_OUT = "GTIN without GTOT"

LONG_OPEN_DAYS = 60

CYCLE_ISSUE_SQL = f"""
    CASE WHEN disc_ts IS NULL THEN '{NO_DISCHARGE}'
         WHEN gtot_ts < disc_ts THEN '{GATE_OUT_BEFORE_DISCHARGE}'
         WHEN gtin_ts < gtot_ts THEN '{RETURN_BEFORE_GATE_OUT}'
         WHEN gtot_ts IS NULL AND gtin_ts IS NOT NULL THEN '{RETURN_WITHOUT_GATE_OUT}' END"""

IS_CYCLE_SQL = f"gate_events > 0 AND container_no <> '{UNKNOWN}'"

# Trip columns that cycles do not need for quality checks or charges.
TRIP_SPAN_COLUMNS = ("first_event_ts", "last_event_ts")

CYCLE_METRICS = {
    "cycles": f"count_if({IS_CYCLE_SQL})",
    "cycles_with_issue": f"count_if({IS_CYCLE_SQL} AND {CYCLE_ISSUE_SQL} IS NOT NULL)",
}

# Metrics over all trips. latest_day covers facts of every event type and container.
TRIP_METRICS = {"latest_day": "to_date(max(last_event_ts))", **CYCLE_METRICS}

# Per-column aggregations for merging partial trips. A known customer or port takes precedence over the unknown member.
_TRIP_AGGREGATIONS = {
    "disc_ts": "min(disc_ts)",
    "gtot_ts": "min(gtot_ts)",
    "gtin_ts": "min(gtin_ts)",
    "first_event_ts": "min(first_event_ts)",
    "last_event_ts": "max(last_event_ts)",
    "gate_events": "sum(gate_events)",
    "valid_from": "max(valid_from)",
    "container_type": "max(container_type)",
    "owner_type": "max_by(owner_type, valid_from)",
    "customer_id": f"max(nullif(customer_id, '{UNKNOWN}'))",
    "port_code": f"max(nullif(port_code, '{UNKNOWN}'))",
    "container_sk": "max_by(container_sk, valid_from)",
    "customer_sk": f"coalesce(max_by(customer_sk, nullif(customer_id, '{UNKNOWN}')), {UNKNOWN_KEY})",
    "port_sk": f"coalesce(max_by(port_sk, nullif(port_code, '{UNKNOWN}')), {UNKNOWN_KEY})",
}

_CYCLE_ORDER = ("disc_ts", "booking_ref")
_DISCHARGE_ATTRIBUTES = (
    "container_type",
    "owner_type",
    "customer_id",
    "port_code",
    *CHARGE_SURROGATE_KEYS,
)


def build_trips(facts: DataFrame, *also_by: str) -> DataFrame:
    """Return one row per container and booking, with each gate move's earliest time and the attributes at discharge."""
    return merge_trips(_facts_to_trip_rows(facts, *also_by), *also_by)


def _facts_to_trip_rows(facts: DataFrame, *also_by: str) -> DataFrame:
    attribute_cols = [name for name in _DISCHARGE_ATTRIBUTES if name in facts.columns]
    return facts.selectExpr(
        *also_by,
        "container_no",
        "booking_ref",
        *(
            f"IF(event_type = '{event_type}', event_ts, NULL) AS {event_type.lower()}_ts"
            for event_type in ("DISC", "GTOT", "GTIN")
        ),
        "event_ts AS first_event_ts",
        "event_ts AS last_event_ts",
        "IF(event_type = 'LOAD', 0, 1) AS gate_events",
        "IF(event_type = 'DISC', valid_from, NULL) AS valid_from",
        *(
            f"IF(event_type = 'DISC', {name}, NULL) AS {name}"
            for name in attribute_cols
        ),
    )


def merge_trips(partial_trips: DataFrame, *also_by: str) -> DataFrame:
    """Merge partial trips that were built from different sets of facts."""
    agg_exprs = [
        expr(f"{sql} AS {name}")
        for name, sql in _TRIP_AGGREGATIONS.items()
        if name in partial_trips.columns
    ]
    return partial_trips.groupBy(*also_by, "container_no", "booking_ref").agg(
        *agg_exprs
    )


def filter_gate_moves(facts: DataFrame) -> DataFrame:
    """Filter to the facts used to build cycles, excluding LOAD events and unknown containers.

    The resulting trips differ from unfiltered ones only in their first and last event timestamps.
    """
    return facts.filter(f"NOT event_type <=> 'LOAD' AND container_no <> '{UNKNOWN}'")


def get_open_or_invalid_trips(facts: DataFrame) -> DataFrame:
    """Return the gate timestamps of open or invalid cycles, which is all the quality checks need."""
    trips = build_trips(filter_gate_moves(facts)).filter(
        f"gtin_ts IS NULL OR {CYCLE_ISSUE_SQL} IS NOT NULL"
    )
    return trips.select(
        "container_no", "booking_ref", "disc_ts", "gtot_ts", "gtin_ts", "gate_events"
    )


def build_numbered_trips(facts: DataFrame, is_hot_key: Column) -> DataFrame:
    """Build trips from `filter_gate_moves` and assign ``cycle_no`` to the valid ones in one shuffle by container.

    To avoid skew, hot containers are also partitioned by booking and are numbered later by `number_cycles`.
    The result omits `TRIP_SPAN_COLUMNS`.
    """
    gate_moves = filter_gate_moves(facts)
    is_hot_key = is_hot_key.eqNullSafe(True)
    unskewed_trips = merge_trips(
        _facts_to_trip_rows(gate_moves.filter(~is_hot_key)).repartition("container_no")
    )
    running_window = (
        Window.partitionBy("container_no")
        .orderBy(*_CYCLE_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = unskewed_trips.withColumn(
        "cycle_no",
        expr(f"count_if({CYCLE_ISSUE_SQL} IS NULL)").over(running_window).cast("int"),
    )
    return union_by_name(numbered, build_trips(gate_moves.filter(is_hot_key))).drop(
        *TRIP_SPAN_COLUMNS
    )


def validate_cycles(trips: DataFrame, as_of: date | None) -> DataFrame:
    """Filter ``trips`` to cycles, adding ``issue`` (null if valid) and the ``as_of_date`` cutoff for open cycles."""
    dimension_exprs = {
        name: expr(f"IF(disc_ts IS NULL OR {name} IS NULL, '{UNKNOWN}', {name})")
        for name in ("customer_id", "port_code")
        if name in trips.columns
    }
    return trips.filter(IS_CYCLE_SQL).withColumns(
        {
            **dimension_exprs,
            "issue": expr(CYCLE_ISSUE_SQL),
            "as_of_date": date_literal(as_of),
        }
    )


def number_cycles(cycles: DataFrame) -> DataFrame:
    """Return the valid cycles with ``cycle_no``, a 1-based sequence number per container in discharge order.

    Containers already numbered by `build_numbered_trips` are not shuffled again.
    """
    valid_cycles = cycles.filter("issue IS NULL")
    if "cycle_no" in valid_cycles.columns:
        newly_numbered = number_cycles(
            valid_cycles.filter("cycle_no IS NULL").drop("cycle_no")
        )
        return union_by_name(
            newly_numbered, valid_cycles.filter("cycle_no IS NOT NULL")
        )
    numbered = with_row_number(valid_cycles, "container_no", _CYCLE_ORDER, "cycle_no")
    return numbered.withColumn("cycle_no", expr("int(cycle_no)"))


def get_quarantined_cycles(cycles: DataFrame) -> DataFrame:
    """Return the cycles with missing or out-of-order events. These are never billed."""
    return cycles.filter("issue IS NOT NULL").select(
        "container_no", "booking_ref", "issue", "disc_ts", "gtot_ts", "gtin_ts"
    )


def get_long_open_cycles(
    cycles: DataFrame, min_days: int = LONG_OPEN_DAYS
) -> DataFrame:
    """Return the valid open cycles that have waited at least ``min_days`` for their next gate move."""
    return (
        cycles.filter("issue IS NULL AND gtin_ts IS NULL")
        .selectExpr(
            "*",
            "IF(gtot_ts IS NULL, 'GTOT', 'GTIN') AS waiting_for",
            "to_date(coalesce(gtot_ts, disc_ts)) AS since_date",
        )
        .withColumn("days_waiting", datediff("as_of_date", "since_date"))
        .filter(f"days_waiting >= {min_days}")
    )
