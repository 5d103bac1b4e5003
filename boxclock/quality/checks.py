"""Data quality checks run on every load. Failed error checks block the load; warnings do not."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, desc, expr, lag

from boxclock.functions.container_numbers import is_valid_container_number
from boxclock.functions.dates import count_time_boundaries, date_literal
from boxclock.layers.catalog import Layers
from boxclock.layers.cycles import (
    LONG_OPEN_DAYS,
    NO_DISCHARGE,
    GATE_OUT_BEFORE_DISCHARGE,
    RETURN_WITHOUT_GATE_OUT,
    get_long_open_cycles,
)
from boxclock.layers.marts import latest_checks
from boxclock.operators.rows import combine_summaries, with_row_number
from boxclock.quality.prices import with_formula_amount
from boxclock.schema import UNKNOWN

ERROR = "error"
WARNING = "warning"
BLOCKING_FAILURE_CONDITION = f"severity = '{ERROR}' AND status = 'fail'"

MAX_REJECT_PERCENT = 2
MAX_FEED_AGE_HOURS = 24


@dataclass(frozen=True)
class Check:
    """A data quality check that passes if ``failed_rows <= threshold``.

    Both are SQL expressions over the layer and cycle metrics. Error checks use only metrics from `measure_layers`.
    """

    name: str
    severity: str
    failed_rows: str
    threshold: str = "0"


# Order matters: check_no is the 1-based position in this tuple.
CHECKS = (
    Check(
        "every raw event is staged or rejected",
        ERROR,
        "abs(raw_events - staged_events - rejected_events)",
    ),
    Check(
        "every staged event has a fact",
        ERROR,
        "abs(staged_events + unstaged_facts - facts)",
    ),
    Check("no event has two facts", ERROR, "facts - fact_ids"),
    Check("every charge lasts at least a day", ERROR, "charges_under_a_day"),
    Check("charges agree with the three-tier formula", ERROR, "formula_mismatches"),
    Check(
        "few raw events are rejected",
        WARNING,
        "rejected_events",
        f"raw_events * {MAX_REJECT_PERCENT} DIV 100",
    ),
    Check("every fact has a known port", WARNING, "unknown_ports"),
    Check("every event has a valid container number", WARNING, "invalid_numbers"),
    Check("every cycle has a discharge", WARNING, "no_discharge"),
    Check("no gate-out precedes its discharge", WARNING, "out_before_discharge"),
    Check("every gate-in has a gate-out", WARNING, "return_without_out"),
    Check(
        f"containers are collected within {LONG_OPEN_DAYS} days",
        WARNING,
        "not_collected",
    ),
    Check(
        f"containers are returned within {LONG_OPEN_DAYS} days", WARNING, "not_returned"
    ),
    Check(
        "hours since the latest staged delivery",
        WARNING,
        "coalesce(feed_age_hours, 0)",
        str(MAX_FEED_AGE_HOURS),
    ),
)


def measure_layers(layers: Layers, now: datetime) -> DataFrame:
    """Return one row of event, fact and charge metrics for the checks. Each layer is counted independently."""
    return combine_summaries(
        layers.raw.events().selectExpr("count(*) AS raw_events"),
        layers.rejected_events.selectExpr("count(*) AS rejected_events"),
        layers.staged_events.agg(
            expr("count(*) AS staged_events"),
            count_if(~is_valid_container_number("container_no")).alias(
                "invalid_numbers"
            ),
            count_time_boundaries(
                "hour", "max(loaded_at)", f"TIMESTAMP_NTZ '{now}'"
            ).alias("feed_age_hours"),
        ),
        layers.facts.selectExpr(
            "count(*) AS facts",
            "count(DISTINCT event_id) AS fact_ids",
            f"count_if(port_code = '{UNKNOWN}') AS unknown_ports",
        ),
        layers.unstaged_facts.selectExpr("count(*) AS unstaged_facts"),
        with_formula_amount(layers.charges, layers.priced_tiers).selectExpr(
            "count_if(charge_days < 1) AS charges_under_a_day",
            "count_if(formula_usd <> charge_usd) AS formula_mismatches",
        ),
    )


def measure_cycles(cycles: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row of cycle metrics. Open cycles are aged up to ``as_of``, by default their own ``as_of_date``."""
    if as_of:
        cycles = cycles.withColumn("as_of_date", date_literal(as_of))
    return combine_summaries(
        cycles.selectExpr(
            f"count_if(issue = '{NO_DISCHARGE}') AS no_discharge",
            f"count_if(issue = '{GATE_OUT_BEFORE_DISCHARGE}') AS out_before_discharge",
            f"count_if(issue = '{RETURN_WITHOUT_GATE_OUT}') AS return_without_out",
        ),
        get_long_open_cycles(cycles).selectExpr(
            "count_if(waiting_for = 'GTOT') AS not_collected",
            "count_if(waiting_for = 'GTIN') AS not_returned",
        ),
    )


def evaluate_checks(
    layers: Layers, now: datetime, as_of: date | None = None
) -> DataFrame:
    """Return one row per check with its failed row count, threshold and pass/fail status.

    Feed freshness is measured at ``now``, and open cycle age at ``as_of``, by default the date of the latest fact.
    """
    return evaluate_measures(
        measure_layers(layers, now), measure_cycles(layers.cycles, as_of)
    )


def closes_gate(layer_metrics: DataFrame) -> bool:
    """Return whether any error check fails on the metrics from `measure_layers`."""
    pass_conditions = (
        f"{check.failed_rows} <= {check.threshold}"
        for check in CHECKS
        if check.severity == ERROR
    )
    return layer_metrics.filter(" AND ".join(pass_conditions)).isEmpty()


def evaluate_measures(layer_metrics: DataFrame, cycle_metrics: DataFrame) -> DataFrame:
    """Build the `evaluate_checks` results from the output of `measure_layers` and `measure_cycles`."""
    stack_args = ", ".join(
        f"{check_no}, '{check.name}', '{check.severity}', bigint({check.failed_rows}), bigint({check.threshold})"
        for check_no, check in enumerate(CHECKS, start=1)
    )
    return (
        combine_summaries(layer_metrics, cycle_metrics)
        .selectExpr(
            f"stack({len(CHECKS)}, {stack_args}) AS (check_no, check_name, severity, failed_rows, threshold)"
        )
        .selectExpr("*", "IF(failed_rows <= threshold, 'pass', 'fail') AS status")
    )


def check_count_exprs() -> dict[str, str]:
    """Return SQL aggregates that count check results by severity and status, such as ``error_checks_failed``."""
    return {
        f"{severity}_checks_{status}ed": f"count_if(severity = '{severity}' AND status = '{status}')"
        for severity in (ERROR, WARNING)
        for status in ("pass", "fail")
    }


def build_scorecard(results: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return one row with a run's pass/fail counts by severity and the number of quarantined cycles."""
    check_counts = results.selectExpr(
        *(f"{sql} AS {name}" for name, sql in check_count_exprs().items())
    )
    return combine_summaries(
        check_counts, quarantine.selectExpr("count(*) AS quarantined_cycles")
    )


def get_latest_run(history: DataFrame) -> DataFrame:
    """Return the latest run's results, ranked by ``failed_rows`` descending, with each check's previous value."""
    previous_failed_rows = lag("failed_rows").over(
        Window.partitionBy("check_no").orderBy("run_id")
    )
    latest_results = latest_checks(
        history.withColumn("previous_failed_rows", previous_failed_rows)
    )
    return with_row_number(latest_results, desc("failed_rows"), "check_no").select(
        "check_no",
        "severity",
        "failed_rows",
        "threshold",
        "status",
        "run_ts",
        "previous_failed_rows",
        "list_position",
    )
