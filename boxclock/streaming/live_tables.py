"""Tables maintained incrementally by the event feed.

Each update merges the batch into the stored table instead of reprocessing earlier events,
and produces the same final table regardless of micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, isnull, lit, to_date, when

from boxclock.functions.container_numbers import is_valid_container_number
from boxclock.functions.dates import date_literal, parse_file_date, timestamp_literal
from boxclock.layers.catalog import (
    FACTS_REVISED,
    LATEST_LIVE_EVENT,
    read_stored_charges,
)
from boxclock.layers.charges import calculate_charges, with_tariff_price
from boxclock.layers.cycles import (
    build_trips,
    validate_cycles,
    merge_trips,
    get_quarantined_cycles,
)
from boxclock.layers.facts import filter_known_containers, with_port
from boxclock.layers.staging import DUPLICATE_IN_BATCH
from boxclock.operators.lookups import Salting, with_keys_in, without_keys_in
from boxclock.operators.rows import union_by_name
from boxclock.plans.dimensions import add_missing_days
from boxclock.plans.facts import FACT_READER, merge_facts
from boxclock.plans.ledger import post_changes, start_run
from boxclock.quality.checks import MAX_REJECT_PERCENT
from boxclock.quality.sequences import (
    BOOKING_KEY,
    find_conflicting_events,
    find_new_conflicts,
)
from boxclock.schema import (
    CHARGE_LEDGER,
    CLOSED_CHARGES,
    CONTAINER_STATUS,
    EVENT_FACT,
    FILE_SCORES,
    OPEN_CHARGES,
    PORT_ACTIVITY,
    PRICED_TIERS,
    QUARANTINE,
    SEQUENCE_ALERTS,
    STAGED_EVENTS,
    TRIPS,
    Table,
)
from boxclock.session import run_concurrently
from boxclock.sources.folders import materialized
from boxclock.sources.warehouse import WriteResult
from boxclock.streaming.feed import LiveTable, StagedBatch

_STATUS_BY_EVENT_TYPE = {
    "LOAD": "at sea",
    "DISC": "in terminal",
    "GTOT": "with customer",
    "GTIN": "empty",
}
_MOVE_COUNTS = {
    "LOAD": "loads",
    "DISC": "discharges",
    "GTOT": "gate_outs",
    "GTIN": "gate_ins",
}


def update_facts(batch: StagedBatch) -> None:
    """Upsert the batch into the event fact table and add any missing calendar days."""
    merge = partial(
        merge_facts, batch.transaction, batch.layers, batch.staged, batch.step.run_id
    )
    run_concurrently(
        batch.warehouse.spark,
        [merge, partial(add_missing_days, batch.transaction, batch.staged)],
    )


def update_charges(batch: StagedBatch) -> None:
    """Merge the batch into the stored trips, revalidate and reprice those affected, and post to the ledger if it exists.

    A trip that becomes invalid loses its charges and is quarantined, and vice versa.
    Open charges accrue with the as-of date, so they are stored separately and repriced in every
    batch, while closed charges are replaced only for affected trips. A tariff change triggers a full
    refresh, as does the first batch after a cutover from batch loads, a correction or a repair.
    """
    transaction = batch.transaction
    warehouse = batch.warehouse
    price_bands = batch.layers.price_bands
    needs_rebuild = not warehouse.has_rows(TRIPS) or warehouse.mark(
        FACTS_REVISED, False
    )
    update_trips = partial(_rebuild_trips if needs_rebuild else _merge_trips, batch)
    (affected_trips, latest_ts), has_new_tariff = run_concurrently(
        warehouse.spark, [update_trips, partial(_sync_priced_tiers, batch)]
    )
    if has_new_tariff and not needs_rebuild:
        affected_trips = union_by_name(
            affected_trips,
            without_keys_in(warehouse.read(TRIPS), affected_trips, TRIPS.key),
        )
    is_full_refresh = needs_rebuild or has_new_tariff
    as_of = latest_ts and latest_ts.date()
    cycles = validate_cycles(affected_trips, as_of)
    charges = calculate_charges(cycles, price_bands)

    def update_open_charges() -> WriteResult:
        if is_full_refresh:
            return transaction.replace(OPEN_CHARGES, charges.filter("is_open"))
        unaffected = without_keys_in(
            warehouse.read(OPEN_CHARGES), affected_trips, TRIPS.key
        ).drop("charge_usd")
        accrued = unaffected.withColumn(
            "charge_days", datediff(date_literal(as_of), "start_date") + 1
        )
        return transaction.replace(
            OPEN_CHARGES,
            union_by_name(
                charges.filter("is_open"), with_tariff_price(accrued, price_bands)
            ),
        )

    def replace_affected(table: Table, rows: DataFrame) -> WriteResult:
        if is_full_refresh:
            return transaction.replace(table, rows)
        transaction.remove(table, affected_trips, TRIPS.key)
        return transaction.append(table, rows)

    update_closed_charges = partial(
        replace_affected, CLOSED_CHARGES, charges.filter("NOT is_open")
    )
    quarantined = get_quarantined_cycles(cycles).withColumn(
        "detected_at", timestamp_literal(batch.step.start_ts)
    )
    *charge_results, _ = run_concurrently(
        warehouse.spark,
        [
            update_open_charges,
            update_closed_charges,
            partial(replace_affected, QUARANTINE, quarantined),
        ],
    )
    if warehouse.has(CHARGE_LEDGER):
        previous_charges = (
            read_stored_charges(warehouse)
            if is_full_refresh
            else _open_or_affected_charges(batch, affected_trips)
        )
        start_run(transaction)
        post_changes(
            transaction,
            previous_charges,
            union_by_name(*(result.read() for result in charge_results)),
            batch.step.run_id,
        )


def _merge_trips(batch: StagedBatch) -> tuple[DataFrame, datetime | None]:
    """Merge the batch into the stored trips. Return the affected trips and the latest event timestamp overall."""
    result = _upsert_aggregates(
        batch,
        TRIPS,
        batch.layers.trips_of(batch.staged),
        merge_trips,
        latest="max(last_event_ts)",
    )
    return result.read(), batch.transaction.advance_watermark(
        LATEST_LIVE_EVENT, result.measures["latest"]
    )


def _rebuild_trips(batch: StagedBatch) -> tuple[DataFrame, datetime | None]:
    """Rebuild all trips from the fact table and the events not yet loaded into it. Only the facts reflect corrections."""
    transaction = batch.transaction
    warehouse = batch.warehouse
    last_fact_run_id = warehouse.last_seen(STAGED_EVENTS, FACT_READER)
    trips = batch.layers.trips_of(
        union_by_name(batch.earlier, batch.staged).filter(
            f"run_id > {last_fact_run_id}"
        )
    )
    if warehouse.has_rows(EVENT_FACT):
        trips = merge_trips(
            union_by_name(trips, build_trips(warehouse.read(EVENT_FACT)))
        )
    result = transaction.replace(TRIPS, trips, latest="max(last_event_ts)")
    transaction.set_mark(FACTS_REVISED, False)
    # A correction can move the latest event timestamp back, so the watermark is overwritten rather than advanced.
    if latest_ts := result.measures["latest"]:
        transaction.set_mark(LATEST_LIVE_EVENT, latest_ts.isoformat())
    return result.read(), latest_ts


def _open_or_affected_charges(
    batch: StagedBatch, affected_trips: DataFrame
) -> DataFrame:
    closed_charges = with_keys_in(
        batch.warehouse.read(CLOSED_CHARGES), affected_trips, TRIPS.key
    )
    return union_by_name(batch.warehouse.read(OPEN_CHARGES), closed_charges)


def _sync_priced_tiers(batch: StagedBatch) -> bool:
    """Record the current tariff tiers as those used for pricing, and return whether they changed."""
    previous_tiers = batch.warehouse.read(PRICED_TIERS)
    current_tiers = batch.layers.dimension("tariff_tier").select(
        *previous_tiers.columns
    )
    has_changed = (
        not union_by_name(current_tiers, previous_tiers)
        .groupBy(*PRICED_TIERS.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    )
    if has_changed:
        batch.transaction.replace(PRICED_TIERS, current_tiers)
    return has_changed


def update_container_status(batch: StagedBatch) -> None:
    """Upsert each container's latest move. Out-of-order events are counted but never overwrite a newer status."""
    status_cases = " ".join(
        f"WHEN '{event_type}' THEN '{status}'"
        for event_type, status in _STATUS_BY_EVENT_TYPE.items()
    )
    moves = filter_known_containers(batch.layers.resolve(batch.staged)).selectExpr(
        "container_no",
        f"CASE event_type {status_cases} END AS status",
        "event_id AS last_event_id",
        "event_ts AS last_event_ts",
        "port_code",
        "booking_ref",
        "1L AS events",
    )

    def get_latest_status(rows: DataFrame) -> DataFrame:
        latest_event = expr(
            "max(struct(last_event_ts, last_event_id, status, port_code, booking_ref)) AS last"
        )
        per_container = rows.groupBy("container_no").agg(
            latest_event, expr("sum(events) AS events")
        )
        return per_container.select("container_no", "last.*", "events")

    _upsert_aggregates(
        batch, CONTAINER_STATUS, get_latest_status(moves), get_latest_status
    )


def update_port_activity(batch: StagedBatch) -> None:
    """Add the batch's moves to the counts per port and event date."""
    moves = with_port(batch.staged, batch.layers.dimension("port")).selectExpr(
        "port_code",
        "to_date(event_ts) AS event_date",
        *(
            f"bigint(event_type = '{event_type}') AS {name}"
            for event_type, name in _MOVE_COUNTS.items()
        ),
    )
    totals = _add_to_stored_counters(batch, PORT_ACTIVITY, moves, _MOVE_COUNTS.values())
    batch.transaction.replace(
        PORT_ACTIVITY, totals.withColumn("empty_surplus", expr("gate_ins - loads"))
    )


def update_file_scores(batch: StagedBatch) -> None:
    """Update the data quality counts per source file, and fail files that exceed the reject threshold."""
    is_staged = isnull("reject_reason")
    flags = {
        "rows_read": lit(True),
        "rows_rejected": ~is_staged,
        "duplicates": col("reject_reason") == DUPLICATE_IN_BATCH,
        "invalid_numbers": is_staged & ~is_valid_container_number("container_no"),
        "late_events": is_staged
        & (to_date("event_ts") < parse_file_date("source_file")),
    }
    rows = union_by_name(batch.staged, batch.rejected).select(
        "source_file",
        *(when(flag, 1).otherwise(0).alias(name) for name, flag in flags.items()),
    )
    status = expr(
        f"IF(100 * rows_rejected > {MAX_REJECT_PERCENT} * rows_read, 'fail', 'pass')"
    )
    batch.transaction.replace(
        FILE_SCORES,
        _add_to_stored_counters(batch, FILE_SCORES, rows, flags).withColumn(
            "status", status
        ),
    )


def raise_sequence_alerts(batch: StagedBatch) -> None:
    """Append one alert for each pair of conflicting events whose second event arrived in this batch."""

    def select_moves(events: DataFrame, is_new: bool) -> DataFrame:
        comparable = events.filter("booking_ref IS NOT NULL AND event_type <> 'LOAD'")
        return comparable.selectExpr(
            *BOOKING_KEY, "event_id", "event_type", "event_ts", f"{is_new} AS is_new"
        )

    new_moves = select_moves(batch.staged, is_new=True)
    salting = Salting(new_moves, "event_id")
    prior_moves = with_keys_in(
        select_moves(batch.earlier, is_new=False), new_moves, BOOKING_KEY, salting
    )
    with materialized(
        find_conflicting_events(union_by_name(new_moves, prior_moves), salting)
    ) as conflicting_events:
        batch.transaction.append(
            SEQUENCE_ALERTS, find_new_conflicts(conflicting_events)
        )


def _add_to_stored_counters(
    batch: StagedBatch, table: Table, increments: DataFrame, counters: Iterable[str]
) -> DataFrame:
    """Sum the stored counters and the batch's increments by key. Only for tables that grow with time, not event volume."""
    combined = union_by_name(batch.warehouse.read(table), increments)
    return combined.groupBy(*table.key).agg(
        *(expr(f"sum({name}) AS {name}") for name in counters)
    )


def _upsert_aggregates(
    batch: StagedBatch,
    table: Table,
    aggregates: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    **metrics: str,
) -> WriteResult:
    """Combine the batch's aggregates with the existing rows for the same keys, and upsert the result."""
    if not batch.warehouse.has_rows(table):
        return batch.transaction.append(table, aggregates, **metrics)
    with (
        materialized(aggregates, dense=True) as incoming,
        materialized(
            with_keys_in(batch.warehouse.read(table), incoming, table.key), dense=True
        ) as existing,
    ):
        batch.transaction.remove(table, existing)
        return batch.transaction.append(
            table, combine(union_by_name(incoming, existing)), **metrics
        )


LIVE_TABLES = {
    table.name: table
    for table in (
        LiveTable(FACT_READER, update_facts),
        LiveTable("charges", update_charges),
        LiveTable("container_status", update_container_status),
        LiveTable("port_activity", update_port_activity),
        LiveTable("file_scores", update_file_scores),
        LiveTable("sequence_alerts", raise_sequence_alerts),
    )
}
