"""Detect event sequence violations within a container and booking.

To avoid a full self-join of each booking's events, one aggregation finds the few bookings
with a violation, and only their events are processed further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, expr, isnotnull, when

from boxclock.functions.dates import count_time_boundaries, second_index
from boxclock.layers.cycles import (
    GATE_OUT_BEFORE_DISCHARGE,
    RETURN_BEFORE_GATE_OUT,
    RETURN_WITHOUT_GATE_OUT,
)
from boxclock.operators.lookups import Salting, lookup
from boxclock.operators.pairs import less_than_join
from boxclock.operators.rows import constant_rows, union_by_name
from boxclock.schema import UNKNOWN
from boxclock.sources.folders import materialized

BOOKING_KEY = ("container_no", "booking_ref")
_BOOKING_VERSION_KEY = (*BOOKING_KEY, "valid_from")
_MOVES = ("disc", "gtot", "gtin")
_MEASURES = {
    "n": ("count", "event_ts"),
    "first": ("min", "event_ts"),
    "last": ("max", "event_ts"),
    "oldest": ("min", "valid_from"),
    "newest": ("max", "valid_from"),
}

# Maps each problem to (join key, move type to count, move type it must not follow).
_OUT_OF_ORDER = {
    GATE_OUT_BEFORE_DISCHARGE: (BOOKING_KEY, "disc", "gtot"),
    f"{GATE_OUT_BEFORE_DISCHARGE}, same version": (
        _BOOKING_VERSION_KEY,
        "disc",
        "gtot",
    ),
    RETURN_BEFORE_GATE_OUT: (BOOKING_KEY, "gtot", "gtin"),
}


def filter_gate_moves(facts: DataFrame) -> DataFrame:
    """Return the discharge, gate-out and gate-in events of known containers."""
    return facts.filter(f"event_type <> 'LOAD' AND container_no <> '{UNKNOWN}'").select(
        *_BOOKING_VERSION_KEY, "event_id", "event_type", "event_ts"
    )


def _summarize_scans(moves: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate each move type's count and min/max timestamp and version by key: ``n_disc``, ``first_disc``, etc."""
    agg_exprs = [
        expr(
            f"{agg_func}(IF(event_type = '{move.upper()}', {column}, NULL)) AS {measure}_{move}"
        )
        for move in _MOVES
        for measure, (agg_func, column) in _MEASURES.items()
    ]
    return moves.groupBy(*key).agg(*agg_exprs)


def _scans_after_sql(move: str, next_move: str) -> str:
    """Build SQL counting ``move`` scans after the first ``next_move`` scan; null if the summary is inconclusive."""
    return f"""CASE WHEN booking_ref IS NULL OR (first_{next_move} < last_{move}) IS NOT TRUE THEN 0
                    WHEN first_{next_move} < first_{move} THEN n_{move}
                    WHEN n_{move} = 2 THEN 1 END"""


def _count_from_summary_sql(key: Sequence[str], move: str, next_move: str) -> str:
    """Build SQL for the `_scans_after_sql` count within ``key`` from a booking-level summary; null if inconclusive."""
    booking_count_sql = _scans_after_sql(move, next_move)
    if key == BOOKING_KEY:
        return booking_count_sql
    return f"""CASE WHEN {booking_count_sql} = 0 OR newest_{next_move} < oldest_{move} OR newest_{move} < oldest_{next_move} THEN 0
                    WHEN oldest_{next_move} = newest_{move} AND oldest_{move} = newest_{next_move} THEN {booking_count_sql} END"""


def count_sequence_violations(moves: DataFrame) -> DataFrame:
    """Count violating events per problem in the output of `filter_gate_moves`.

    Events with a null booking never match other events. One aggregation resolves every booking, unless
    repeated scans of a move fall both before and after the next move or a version change. Only those
    bookings need a second read of the events, which is shared by all problems.
    """
    counts_sql = ", ".join(
        _count_from_summary_sql(*rule) for rule in _OUT_OF_ORDER.values()
    )
    bookings = _summarize_scans(moves, BOOKING_KEY).selectExpr(
        *BOOKING_KEY,
        f"array({counts_sql}) AS counts",
        "IF(n_gtot = 0 OR booking_ref IS NULL, n_gtin, 0) AS without_gate_out",
    )
    count_columns = [col("counts")[index] for index in range(len(_OUT_OF_ORDER))]
    is_resolved = isnotnull(sum(count_columns))
    *totals, without_gate_out, unresolved_count = bookings.agg(
        *(F.sum(when(is_resolved, count)) for count in count_columns),
        F.sum("without_gate_out"),
        count_if(~is_resolved),
    ).first()
    violation_counts = {
        problem: total or 0 for problem, total in zip(_OUT_OF_ORDER, totals)
    }
    violation_counts[RETURN_WITHOUT_GATE_OUT] = without_gate_out or 0
    if unresolved_count:
        unresolved_keys = bookings.filter(~is_resolved).select(*BOOKING_KEY)
        salting = Salting(moves, "event_id")
        with materialized(
            lookup(
                moves, unresolved_keys, BOOKING_KEY, how="left_semi", salting=salting
            )
        ) as unresolved_moves:
            for problem, rule in _OUT_OF_ORDER.items():
                violation_counts[problem] += _find_out_of_order_scans(
                    unresolved_moves, *rule
                ).count()
    return constant_rows(
        moves.sparkSession,
        {"problem": "string", "events": "bigint"},
        violation_counts.items(),
    )


def _find_out_of_order_scans(
    moves: DataFrame, key: Sequence[str], move: str, next_move: str
) -> DataFrame:
    """Return the ``move`` scans that occur after the first ``next_move`` scan with the same key."""
    cutoffs = (
        _summarize_scans(moves, key)
        .filter(f"first_{next_move} < last_{move}")
        .select(*key, f"first_{next_move}")
    )
    scans = moves.filter(col("event_type") == move.upper())
    is_out_of_order = f"first_{next_move} < event_ts"
    return lookup(
        scans,
        cutoffs,
        key,
        where=is_out_of_order,
        how="left_semi",
        salting=Salting(scans, "event_id"),
    )


def first_early_gate_outs(moves: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first pairs of a discharge and an earlier gate-out with the same booking and container version.

    Pairs are ordered by discharge time. Every discharge after its booking's first gate-out has at least
    one match, so only the first ``limit`` such discharges need to be joined to get the first ``limit`` pairs.
    """
    discharges = (
        _find_out_of_order_scans(moves, _BOOKING_VERSION_KEY, "disc", "gtot")
        .selectExpr(
            *_BOOKING_VERSION_KEY, "event_id AS disc_event_id", "event_ts AS disc_ts"
        )
        .orderBy("disc_ts", "disc_event_id")
        .limit(limit)
    )
    return (
        moves.filter("event_type = 'GTOT'")
        .selectExpr(
            *_BOOKING_VERSION_KEY, "event_id AS gtot_event_id", "event_ts AS gtot_ts"
        )
        .join(broadcast(discharges), list(_BOOKING_VERSION_KEY))
        .filter("gtot_ts < disc_ts")
        .orderBy("disc_ts", "disc_event_id", "gtot_event_id")
        .limit(limit)
        .select("disc_event_id", "gtot_event_id", *BOOKING_KEY, "disc_ts", "gtot_ts")
        .withColumn(
            "hours_gtot_before_disc",
            count_time_boundaries("hour", "gtot_ts", "disc_ts"),
        )
    )


def find_conflicting_events(events: DataFrame, salting: Salting) -> DataFrame:
    """Return one row per conflicting event and ``problem``, with ``is_early`` marking the earlier side of the conflict.

    ``second`` is the event's offset from the booking's first conflicting event; ``span`` is the offset of the last.
    """
    stack_sql = f"""
        stack(2, '{GATE_OUT_BEFORE_DISCHARGE}', CASE event_type WHEN 'GTOT' THEN true WHEN 'DISC' THEN false END,
                 '{RETURN_BEFORE_GATE_OUT}', CASE event_type WHEN 'GTIN' THEN true WHEN 'GTOT' THEN false END)"""
    candidates = (
        events.filter("booking_ref IS NOT NULL AND event_type <> 'LOAD'")
        .withColumn("second", second_index("event_ts"))
        .selectExpr("*", f"{stack_sql} AS (problem, is_early)")
        .filter("is_early IS NOT NULL")
    )
    conflict_ranges = (
        candidates.groupBy(*BOOKING_KEY, "problem")
        .agg(
            expr("min(IF(is_early, second, NULL)) AS first_early"),
            expr("max(IF(is_early, NULL, second)) AS last_late"),
        )
        .filter("first_early < last_late")
    )
    has_conflict = "IF(is_early, second < last_late, second > first_early)"
    return (
        lookup(
            candidates,
            conflict_ranges,
            [*BOOKING_KEY, "problem"],
            where=has_conflict,
            how="inner",
            salting=salting,
        )
        .withColumns(
            {
                "second": expr("second - first_early"),
                "span": expr("last_late - first_early"),
            }
        )
        .drop("first_early", "last_late")
    )


def find_new_conflicts(conflicting_events: DataFrame) -> DataFrame:
    """Return one row per conflicting pair from `find_conflicting_events` in which at least one event ``is_new``."""

    def join_pairs(early_condition: str, late_condition: str) -> DataFrame:
        join_keys = [*BOOKING_KEY, "problem", "span"]
        early_events, late_events = (
            conflicting_events.filter(condition).selectExpr(
                *join_keys, f"event_id AS {side}_event_id", f"second AS {side}_second"
            )
            for side, condition in (
                ("early", early_condition),
                ("late", late_condition),
            )
        )
        return less_than_join(
            early_events,
            late_events,
            join_keys,
            "early_second",
            "late_second",
            "length(bin(span))",
        )

    return union_by_name(
        join_pairs("is_early AND is_new", "NOT is_early"),
        join_pairs("is_early AND NOT is_new", "NOT is_early AND is_new"),
    ).selectExpr(
        "early_event_id",
        "late_event_id",
        "problem",
        *BOOKING_KEY,
        "late_second - early_second AS seconds_apart",
    )
