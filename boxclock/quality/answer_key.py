"""Verify the validation rules by reconciling known injected errors with the errors the load detected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from boxclock.functions.container_numbers import is_valid_container_number
from boxclock.layers.catalog import Layers
from boxclock.layers.cycles import GATE_OUT_BEFORE_DISCHARGE, get_long_open_cycles
from boxclock.layers.staging import DUPLICATE_IN_BATCH, INVALID_TIMESTAMP
from boxclock.operators.lookups import prefilter_by_keys, with_keys_in
from boxclock.operators.rows import constant_rows, union_by_name
from boxclock.schema import TRIPS, UNKNOWN
from boxclock.sources.csv_files import read_csv_files
from boxclock.sources.folders import Folder

ERROR_TYPES = (
    "duplicate_event",
    "invalid_timestamp",
    "unknown_port",
    "bad_check_digit",
    "out_of_order",
    "missing_gtin",
)


def read_answer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Read the known errors from a folder of CSV files with ``event_id`` and ``error_type`` columns."""
    columns = {"event_id": "string", "error_type": "string"}
    file_names = Folder(spark, folder).names()
    if not file_names:
        return constant_rows(spark, columns, [])
    return read_csv_files(spark, folder, file_names, list(columns)).select(*columns)


def reconcile_answer_key(answer_key: DataFrame, layers: Layers) -> DataFrame:
    """Count the injected errors of each type and how many of them the load detected.

    A missing gate-in has no event to match on and only appears as a container that is never
    returned. All such containers are counted, so the detected count may exceed the injected count.
    """
    rejected = layers.rejected_events
    facts = layers.facts
    out_of_order_cycles = layers.cycles.filter(
        col("issue") == GATE_OUT_BEFORE_DISCHARGE
    )
    # Lookups never modify booking_ref, so this filter is pushed down to the scan even if the facts are derived.
    candidates = prefilter_by_keys(facts, out_of_order_cycles, ["booking_ref"])
    errors_by_type = {
        "duplicate_event": rejected.filter(col("reject_reason") == DUPLICATE_IN_BATCH),
        "invalid_timestamp": rejected.filter(col("reject_reason") == INVALID_TIMESTAMP),
        "unknown_port": facts.filter(col("port_code") == UNKNOWN),
        "bad_check_digit": layers.staged_events.filter(
            ~is_valid_container_number("container_no")
        ),
        "out_of_order": with_keys_in(candidates, out_of_order_cycles, TRIPS.key),
    }
    detected_errors = (
        df.selectExpr("event_id", f"'{name}' AS error_type", "1 AS detected")
        for name, df in errors_by_type.items()
    )
    event_flags = (
        union_by_name(
            answer_key.selectExpr("event_id", "error_type", "1 AS injected"),
            *detected_errors,
        )
        .groupBy("event_id", "error_type")
        .agg(expr("max(injected) AS injected"), expr("max(detected) AS detected"))
        .filter("injected = 1")
    )
    missing_gate_ins = get_long_open_cycles(layers.cycles).filter(
        "waiting_for = 'GTIN'"
    )
    all_types = constant_rows(
        answer_key.sparkSession, {"error_type": "string"}, zip(ERROR_TYPES)
    )
    return (
        union_by_name(
            event_flags,
            missing_gate_ins.selectExpr(
                "'missing_gtin' AS error_type", "1 AS detected"
            ),
            all_types,
        )
        .groupBy("error_type")
        .agg(expr("count(injected) AS injected"), expr("count(detected) AS detected"))
    )
