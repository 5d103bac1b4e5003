"""Load the event and charge fact tables."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, nullif

from boxclock import schema
from boxclock.functions.dates import date_key, date_literal
from boxclock.layers.catalog import FACTS_REVISED, Layers
from boxclock.layers.charges import calculate_charges
from boxclock.layers.facts import (
    CORRECTABLE_COLUMNS,
    with_container_version,
    with_customer,
    with_port,
    with_vessel,
)
from boxclock.layers.staging import extract_corrections
from boxclock.operators.lookups import (
    flag_candidate_rows,
    is_large_input,
    shared_keys,
    with_keys_in,
)
from boxclock.operators.merge import get_upsert_rows
from boxclock.operators.tasks import bounded_tasks
from boxclock.plans.dimensions import add_missing_days
from boxclock.plans.ledger import post_changes
from boxclock.schema import CHARGE_FACT, EVENT_FACT
from boxclock.session import run_concurrently
from boxclock.sources.folders import materialize, materialized, scratch_scope
from boxclock.sources.run_log import Step
from boxclock.sources.warehouse import (
    ArrivalOffset,
    Transaction,
    Warehouse,
    WriteResult,
)

# Reader name shared by batch loads and the stream to track their offset in the staged events.
FACT_READER = "facts"

# Maps each change flag to the fact columns that a repair can update.
_REPAIRABLE_COLUMNS = {
    "version_changed": "struct(container_no, valid_from)",
    "port_changed": "port_code",
    "customer_changed": "customer_id",
    "vessel_changed": "vessel_id",
}
_SOURCE_CODE_COLUMNS = ("container_no", "port_code")
_EVENT_TIME_WATERMARK = f"{EVENT_FACT.name}.event_ts"


class LiveWarehouseError(RuntimeError):
    """Raised when a batch load starts on a warehouse whose charges are maintained by a stream."""

    def __init__(self):
        super().__init__(
            "a stream keeps the charges of this warehouse; reset it to go back to batch loads"
        )


class FactLoadResult(NamedTuple):
    """Metrics for one fact load. ``late_rows`` counts events older than the latest previously loaded event."""

    rows_read: int
    rows_inserted: int
    late_rows: int
    watermark_ts: datetime | None


def load_facts(
    warehouse: Warehouse, layers: Layers, arrived_before: datetime | None = None
) -> FactLoadResult:
    """Merge staged events that arrived after the watermark into the fact table and advance the watermark.

    The watermark tracks arrival time, not event time, so late-arriving events are always loaded.
    Events that arrived at or after ``arrived_before`` are deferred to a later run.
    """
    with (
        warehouse.log.step("dw.load_fact_container_event") as step,
        warehouse.transaction() as transaction,
    ):
        events = layers.staged_after(warehouse.progress(EVENT_FACT))
        if arrived_before:
            events = events.filter(f"loaded_at < TIMESTAMP_NTZ '{arrived_before}'")
        is_late = f"event_ts < TIMESTAMP_NTZ '{warehouse.watermark(_EVENT_TIME_WATERMARK) or datetime.min}'"
        batch_stats = events.selectExpr(
            "count(*)", f"count_if({is_late})", "max(struct(loaded_at, raw_id))"
        )
        rows_read, late_rows, last_arrival = batch_stats.first()
        transaction.keep(EVENT_FACT)
        rows_inserted = (
            _count_inserted(merge_facts(transaction, layers, events, step.run_id))
            if rows_read
            else 0
        )
        watermark = transaction.advance_progress(
            EVENT_FACT, last_arrival and ArrivalOffset(*last_arrival)
        )
        if not arrived_before:
            transaction.mark_seen(schema.STAGED_EVENTS, FACT_READER)
        step.count(rows_read, rows_inserted)
    return FactLoadResult(
        rows_read, rows_inserted, late_rows, watermark and watermark.loaded_at
    )


def apply_corrections(warehouse: Warehouse, layers: Layers) -> Step:
    """Apply re-sent events as corrections to the fact table. This operation is idempotent.

    If staging rejected every copy of an event, it is inserted here and recorded so the quality checks account for it.
    Charges are updated by the next run or micro-batch.
    """
    with (
        warehouse.log.step("dw.correct_fact_container_event") as step,
        warehouse.transaction() as transaction,
    ):
        corrections = materialize(extract_corrections(layers.rejected_events))
        result = merge_facts(transaction, layers, corrections, step.run_id)
        if _count_inserted(result):
            transaction.append(
                schema.CORRECTION_INSERTS, result.read().filter("updates = 0")
            )
        if result.rows:
            transaction.set_mark(FACTS_REVISED, True)
            if warehouse.has(schema.DIM_DATE):
                add_missing_days(transaction, result.read())
        step.count(corrections.count(), _count_inserted(result))
    return step


def merge_facts(
    transaction: Transaction, layers: Layers, events: DataFrame, run_id: int
) -> WriteResult:
    """Upsert staged events into the fact table by event ID, writing only new or changed rows."""
    facts = _resolve_dimensions(layers, events).withColumn("run_id", lit(run_id))
    with scratch_scope(), bounded_tasks(events.sparkSession, events):
        upserts = get_upsert_rows(
            _find_existing_facts(transaction.warehouse, events),
            facts,
            EVENT_FACT.key,
            CORRECTABLE_COLUMNS,
        )
        result = transaction.upsert(
            EVENT_FACT, upserts, overwrites="updates > 0", latest_event="max(event_ts)"
        )
    transaction.advance_watermark(
        _EVENT_TIME_WATERMARK, result.measures["latest_event"]
    )
    return result


def repair_facts(warehouse: Warehouse, layers: Layers) -> Step:
    """Rerun the dimension lookups for all stored facts and update those affected by late-arriving dimensions.

    Only changed facts are written, and ``dw.fact_repair`` records what changed in each.
    The repair is idempotent. Charges are updated by the next run or micro-batch.
    """
    with (
        warehouse.log.step("dw.repair_fact_container_event") as step,
        warehouse.transaction() as transaction,
    ):
        stored_facts = warehouse.read(EVENT_FACT)
        events = stored_facts.selectExpr(
            *(name for name in schema.EVENT_FIELDS if name not in _SOURCE_CODE_COLUMNS),
            *(
                f"coalesce(unlisted_{name}, {name}) AS {name}"
                for name in _SOURCE_CODE_COLUMNS
            ),
            *(
                "source_file",
                "loaded_at",
                "updates + 1 AS updates",
                f"{step.run_id} AS run_id",
            ),
            *(
                f"{key_expr} AS {flag}"
                for flag, key_expr in _REPAIRABLE_COLUMNS.items()
            ),
        )
        flags = {
            flag: expr(f"{flag} <> {key_expr}")
            for flag, key_expr in _REPAIRABLE_COLUMNS.items()
        }
        has_changed = " OR ".join(flags)
        with (
            materialized(
                _find_repair_candidates(layers, events), dense=True
            ) as candidates,
            materialized(
                _resolve_dimensions(layers, candidates)
                .withColumns(flags)
                .filter(has_changed),
                dense=True,
            ) as changed,
        ):
            transaction.append(schema.FACT_REPAIRS, changed)
            rows_repaired = transaction.upsert(EVENT_FACT, changed).rows
        if rows_repaired:
            transaction.set_mark(FACTS_REVISED, True)
        step.count(stored_facts.count(), rows_repaired)
    return step


def load_charges(
    warehouse: Warehouse, layers: Layers, as_of: date | None = None
) -> Step:
    """Overwrite the charge table. Open charges accrue up to ``as_of``, which defaults to the latest fact date.

    The tariff tiers used for pricing and the ledger, if enabled, are updated in the same transaction.
    Surrogate keys are populated for the dimensions that have been loaded.
    """
    if layers.is_live:
        raise LiveWarehouseError
    with (
        warehouse.log.step("dw.load_dd_charge") as step,
        warehouse.transaction() as transaction,
    ):

        def write_charges() -> WriteResult:
            cycles = layers.numbered_cycles.withColumn(
                "as_of_date", date_literal(as_of or layers.as_of)
            )
            null_keys = {
                name: lit(None)
                for name in schema.CHARGE_SURROGATE_KEYS
                if name not in cycles.columns
            }
            charges = calculate_charges(cycles, layers.price_bands).withColumns(
                null_keys | {"date_key": date_key("start_date")}
            )
            return transaction.replace(CHARGE_FACT, charges)

        write_tiers = partial(
            transaction.replace, schema.PRICED_TIERS, layers.dimension("tariff_tier")
        )
        with bounded_tasks(warehouse.spark, warehouse.read(EVENT_FACT)):
            result, _ = run_concurrently(warehouse.spark, [write_charges, write_tiers])
        if warehouse.has(schema.CHARGE_LEDGER):
            post_changes(
                transaction, warehouse.read(CHARGE_FACT), result.read(), step.run_id
            )
        step.count(
            layers.trip_totals["cycles"],
            result.rows,
            layers.trip_totals["cycles_with_issue"],
        )
    return step


def _find_existing_facts(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return the stored facts whose IDs appear in ``events``.

    Large batches are first compared by ID only. Usually all IDs are new, so the join can be skipped.
    """
    stored_facts = warehouse.read(EVENT_FACT)
    join_key = EVENT_FACT.key
    if not (warehouse.has_rows(EVENT_FACT) and is_large_input(events)):
        return with_keys_in(stored_facts, events, join_key)
    existing_keys = materialize(shared_keys(stored_facts, events, join_key))
    return (
        stored_facts.limit(0)
        if existing_keys.isEmpty()
        else with_keys_in(stored_facts, existing_keys, join_key)
    )


def _resolve_dimensions(layers: Layers, events: DataFrame) -> DataFrame:
    """Look up the dimensions for staged events, preserving unmatched source codes in ``unlisted_*`` columns."""
    facts = layers.resolve(events, _SOURCE_CODE_COLUMNS)
    unmatched_codes = {
        f"unlisted_{name}": nullif(f"sent_{name}", name)
        for name in _SOURCE_CODE_COLUMNS
    }
    return facts.withColumns(unmatched_codes).drop(
        *(f"sent_{name}" for name in _SOURCE_CODE_COLUMNS)
    )


def _find_repair_candidates(layers: Layers, events: DataFrame) -> DataFrame:
    """Return a superset of the events whose dimension keys, held in the ``_REPAIRABLE_COLUMNS`` columns, are stale.

    Lookups run once per distinct (code, stored key) pair to avoid shuffling the events. Container versions
    are contiguous, so a version that is valid for the first and last event is valid for all events in between.
    """
    lookups = {
        "version_changed": ("container_no", with_container_version, layers.versions),
        "port_changed": ("port_code", with_port, layers.dimension("port")),
        "customer_changed": (
            "booking_ref",
            with_customer,
            layers.reference("shipment"),
            layers.dimension("customer"),
        ),
        "vessel_changed": (
            "voyage_no",
            with_vessel,
            layers.reference("voyage"),
            layers.dimension("vessel"),
        ),
    }
    ts_bounds = explode(array(F.min("event_ts"), F.max("event_ts"))).alias("event_ts")
    flagged = events
    for flag, (join_key, lookup_fn, *tables) in lookups.items():
        is_scd2 = flag == "version_changed"
        key_pairs = (
            events.groupBy(join_key, flag).agg(ts_bounds)
            if is_scd2
            else events.select(join_key, flag).distinct()
        )
        stale_keys = lookup_fn(
            key_pairs.withColumn("sent", col(join_key)), *tables
        ).filter(f"{flag} <> {_REPAIRABLE_COLUMNS[flag]}")
        flagged = flag_candidate_rows(
            flagged, stale_keys.selectExpr(f"sent AS {join_key}", flag), f"maybe_{flag}"
        )
    return flagged.filter(" OR ".join(f"maybe_{flag}" for flag in lookups)).select(
        *events.columns
    )


def _count_inserted(result: WriteResult) -> int:
    return result.rows - result.measures["overwritten"]
