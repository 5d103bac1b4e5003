"""Pipeline entry points for schedulers."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Row

from boxclock import schema
from boxclock.layers.catalog import ALL_LOOKUPS, Layers
from boxclock.plans.checks import CheckTally, run_checks
from boxclock.plans.compaction import compact_if_due
from boxclock.plans.dimensions import DIMENSIONS, load_dimensions, surrogate_key
from boxclock.plans.facts import LiveWarehouseError, load_charges, load_facts
from boxclock.plans.intake import load_event_files, load_reference_files
from boxclock.plans.ledger import reverse_all_charges, start_run
from boxclock.plans.staging import load_events, load_reference_data
from boxclock.reports.loads import step_summary
from boxclock.session import run_concurrently
from boxclock.sources.csv_files import list_event_files
from boxclock.sources.raw import ATTACHED_FOLDER, LandedTables, RawLayer, get_raw_layer
from boxclock.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Per-step metrics for a run, with its check counts by severity."""

    steps: list[Row]
    checks: CheckTally

    def __str__(self) -> str:
        lines = [
            f"{row.step}: {row.status}, {row.rows_read} read, {row.rows_inserted} inserted, "
            f"{row.rows_rejected} rejected, {row.seconds} s"
            for row in self.steps
        ]
        return "\n".join([*lines, str(self.checks)])


def run_daily(
    warehouse: Warehouse,
    events_folder: str,
    reference_folder: str,
    last_day: date | None = None,
    now: datetime | None = None,
) -> RunReport:
    """Run the full pipeline, from CSV ingestion to charges. Results are unchanged if there are no new files."""
    spark = warehouse.spark
    previous_run_id = warehouse.log.last_run_id
    raw = LandedTables(warehouse)
    if Layers(raw, warehouse).is_live:
        raise LiveWarehouseError
    if not any(
        day <= (last_day or day)
        for day in list_event_files(spark, events_folder, warn=False)
    ):
        raise FileNotFoundError(f"no event file to load in {events_folder}")
    run_concurrently(
        spark,
        [
            partial(load_reference_files, warehouse, reference_folder),
            partial(load_event_files, warehouse, events_folder, last_day=last_day),
        ],
    )
    checks = run_transform(warehouse, raw, now)
    steps = step_summary(warehouse.log.read(), after_run_id=previous_run_id).collect()
    report = RunReport(sorted(steps, key=lambda row: row.first_run_id), checks)
    logger.info("daily run finished\n%s", report)
    return report


def run_transform(
    warehouse: Warehouse, raw: RawLayer | None = None, now: datetime | None = None
) -> CheckTally:
    """Run the staging, dimension, fact, check and charge steps. ``raw`` defaults to the warehouse's raw layer.

    Checks run before pricing, so a failed error-severity check leaves the existing charges in
    place. They therefore audit the previous run's charges against that run's tariff.
    Safe to retry after any failure: completed increments are not reloaded.
    """
    raw = raw or get_raw_layer(warehouse)
    layers = Layers(raw, warehouse)
    if layers.is_live:
        raise LiveWarehouseError
    with warehouse.log.step(schema.TRANSFORM_STEP):
        with warehouse.transaction() as transaction:
            transaction.keep(schema.CHARGE_FACT)
            start_run(transaction)
        load_reference_data(warehouse, raw)
        load_events(warehouse, raw)
        load_dimensions(warehouse, layers)
        load_facts(warehouse, layers)
        checks = run_checks(warehouse, layers, now)
        load_charges(warehouse, layers)
    compact_if_due(warehouse)
    return checks


def load_event_fact(warehouse: Warehouse, layers: Layers) -> None:
    """Load only the event fact table and its dependencies: the staged events and the dimensions it references."""
    prepare_event_fact(warehouse, layers)
    load_facts(warehouse, layers)


def prepare_event_fact(warehouse: Warehouse, layers: Layers) -> None:
    """Stage the events and load their lookup tables concurrently."""
    run_concurrently(
        warehouse.spark,
        [
            partial(load_events, warehouse, layers.raw),
            partial(load_lookup_tables, warehouse, layers),
        ],
    )


def load_lookup_tables(warehouse: Warehouse, layers: Layers) -> None:
    """Load the dimensions, shipments and voyages used to enrich events."""
    load_tasks = (
        partial(load_reference_data, warehouse, layers.raw, ["shipment", "voyage"]),
        partial(load_dimensions, warehouse, layers, ["container", *ALL_LOOKUPS]),
    )
    run_concurrently(warehouse.spark, load_tasks)


def reset(warehouse: Warehouse) -> None:
    """Truncate every layer and clear the load state, so the next run performs a full reload.

    The unknown members, date dimension, run log, check history, ledger and any attached
    raw folder are preserved. No files are deleted.
    """
    with warehouse.log.step(
        "etl.reset"
    ) as step, warehouse.transaction() as transaction:

        def keep_unknown_member(table: schema.Table) -> None:
            transaction.replace(
                table,
                warehouse.read(table).filter(
                    f"{surrogate_key(table)} = {schema.UNKNOWN_KEY}"
                ),
            )

        transaction.clear_all()
        reverse_all_charges(transaction, step.run_id)
        if attached_folder := warehouse.mark(ATTACHED_FOLDER):
            transaction.set_mark(ATTACHED_FOLDER, attached_folder)
        for table in filter(warehouse.has, (schema.DIM_DATE, schema.CHECK_RESULTS)):
            transaction.keep(table)
        dims_to_reset = (
            table
            for table in DIMENSIONS.values()
            if table is not schema.DIM_DATE and warehouse.has(table)
        )
        run_concurrently(
            warehouse.spark,
            (partial(keep_unknown_member, table) for table in dims_to_reset),
        )
