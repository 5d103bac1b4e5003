"""Data quality report entry points. Each takes a SparkSession and the path of a warehouse or raw table directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from boxclock.functions.dates import utc_now
from boxclock.layers.catalog import ALL_LOOKUPS, open_layers
from boxclock.layers.cycles import get_long_open_cycles
from boxclock.layers.reference import get_invalid_rows
from boxclock.operators.rows import group_with_total, union_by_name
from boxclock.quality import checks, container_numbers, integrity, sequences, status
from boxclock.schema import REFERENCE_TABLES
from boxclock.sources.warehouse import Warehouse

# Default evaluation time for an extract of raw tables: the night after its last delivery.
CHECK_TIME = datetime(2026, 6, 30, 2)


def warehouse_status(spark: SparkSession, path: str) -> DataFrame:
    """Return a warehouse's latest check results, including blocking failures and the as-of date of its charges."""
    return status.get_latest_status(Warehouse(spark, path))


def quality_scorecard(
    spark: SparkSession, path: str, now: datetime | None = None
) -> DataFrame:
    """Return pass/fail counts by severity and the number of quarantined cycles.

    For a warehouse, feed freshness is measured against the current time by default.
    """
    now = now or (utc_now() if Warehouse(spark, path).version else CHECK_TIME)
    layers = open_layers(spark, path, "port").judged_once()
    return checks.build_scorecard(
        checks.evaluate_checks(layers, now), layers.quarantine
    )


def quarantine_summary(spark: SparkSession, path: str) -> DataFrame:
    """Count quarantined cycles by issue, with a total row."""
    cycle_count = count("container_no").alias("cycles")
    return group_with_total(
        open_layers(spark, path).quarantine, "issue", "TOTAL", cycle_count
    ).drop("is_total")


def long_open_cycles(spark: SparkSession, path: str) -> DataFrame:
    """List containers not collected or not returned after 60 days, which indicates abandonment or missing scans."""
    return get_long_open_cycles(
        open_layers(spark, path, "port", "customer").numbered_cycles
    ).select(
        "container_no",
        "cycle_no",
        "booking_ref",
        "customer_id",
        "port_code",
        "waiting_for",
        "since_date",
        "days_waiting",
    )


def layer_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Count the rows in every layer to verify that none were lost between raw and staging."""
    return integrity.count_layer_rows(open_layers(spark, path).judged_once())


def fact_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Reconcile the event fact table with staging, and count failed lookups and late arrivals."""
    layers = open_layers(spark, path, *ALL_LOOKUPS)
    return integrity.reconcile_facts(
        layers.staged_events, layers.facts, layers.unstaged_facts
    )


def key_integrity_report(spark: SparkSession, path: str) -> DataFrame:
    """Count violations of the primary and foreign key constraints that the storage layer does not enforce."""
    return integrity.check_key_integrity(
        open_layers(spark, path, *ALL_LOOKUPS).resolved_once()
    )


def container_history_integrity(spark: SparkSession, path: str) -> DataFrame:
    """Count versions, empty validity intervals, gaps and overlaps in the container history."""
    return integrity.check_history_integrity(open_layers(spark, path).versions)


def reference_defect_summary(spark: SparkSession, path: str) -> DataFrame:
    """Count invalid reference rows by table, snapshot and failing column, for reporting to the data owners."""
    raw = open_layers(spark, path).raw
    invalid_rows = union_by_name(
        *(
            get_invalid_rows(raw.reference(name), table)
            for name, table in REFERENCE_TABLES.items()
        )
    )
    return invalid_rows.groupBy("table_name", "loaded_at", "bad_column").agg(
        expr("count(*) AS rows_bad")
    )


def container_number_validation(spark: SparkSession, path: str) -> DataFrame:
    """Validate the format and check digit of every container number in the feed, and count its events."""
    return container_numbers.validate_numbers(open_layers(spark, path).staged_events)


def container_number_repair(spark: SparkSession, path: str) -> DataFrame:
    """Suggest a fleet container for each invalid number so that its events can be recovered."""
    layers = open_layers(spark, path)
    return container_numbers.suggest_repairs(
        layers.staged_events, layers.reference("container")
    )


def impossible_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Count physically impossible event sequences."""
    return sequences.count_sequence_violations(
        sequences.filter_gate_moves(open_layers(spark, path).facts)
    )


def early_gate_out_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Return the ten earliest event pairs in which a container's gate-out precedes its discharge."""
    layers = open_layers(spark, path)
    return sequences.first_early_gate_outs(
        layers.rereadable(sequences.filter_gate_moves(layers.facts))
    )
