"""Load the staging layer from the raw layer."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from boxclock.layers.reference import (
    get_invalid_rows,
    find_duplicate_keys,
    stage_reference,
)
from boxclock.layers.staging import judge_events
from boxclock.operators.rows import combine_summaries, union_by_name
from boxclock.operators.tasks import bounded_tasks
from boxclock.schema import (
    REFERENCE_TABLES,
    REJECTED_EVENTS,
    REJECTED_REFERENCE,
    STAGED_EVENTS,
    ReferenceTable,
)
from boxclock.session import run_concurrently
from boxclock.sources.folders import scratch_scope
from boxclock.sources.raw import RawLayer
from boxclock.sources.run_log import Step
from boxclock.sources.warehouse import Transaction, Warehouse, WriteResult

EVENT_STAGING_STEP = "stg.load_container_event"


class InvalidReferenceDataError(ValueError):
    """Raised when a strict load finds an invalid row or a duplicate key within a snapshot."""


class ReferenceCounts(NamedTuple):
    """Row counts by staging outcome for one reference table."""

    table_name: str
    rows_read: int
    rows_bad: int
    rows_superseded: int
    rows_staged: int


def load_reference_data(
    warehouse: Warehouse,
    raw: RawLayer,
    names: Collection[str] = tuple(REFERENCE_TABLES),
    strict: bool = False,
) -> list[ReferenceCounts]:
    """Atomically overwrite the named typed reference tables and the rejected rows table.

    In ``strict`` mode, an invalid row or a duplicate key within a snapshot fails the load and nothing is committed.
    """
    raw_dfs = {name: raw.reference(name) for name in names}
    with warehouse.log.step(
        "stg.load_reference_data"
    ) as step, warehouse.transaction() as transaction:

        def count_rows() -> dict[str, int]:
            return (
                combine_summaries(
                    *(
                        raw_dfs[name].selectExpr(f"count(*) AS {name}")
                        for name in raw_dfs
                    )
                )
                .first()
                .asDict()
            )

        def write_invalid_rows() -> WriteResult:
            invalid_rows = union_by_name(
                *(
                    get_invalid_rows(raw_dfs[name], REFERENCE_TABLES[name])
                    for name in names
                )
            )
            count_exprs = {
                name: f"count_if(table_name = 'raw_{name}')" for name in raw_dfs
            }
            return transaction.replace(REJECTED_REFERENCE, invalid_rows, **count_exprs)

        def stage_table(table: ReferenceTable) -> int:
            if strict and not find_duplicate_keys(raw_dfs[table.name], table).isEmpty():
                raise InvalidReferenceDataError(
                    f"a snapshot of {table.name} has a key twice"
                )
            return transaction.replace(
                table.staged, stage_reference(raw_dfs[table.name], table)
            ).rows

        staging_tasks = (partial(stage_table, REFERENCE_TABLES[name]) for name in names)
        with bounded_tasks(warehouse.spark, *raw_dfs.values()):
            *staged_counts, rejected, read_counts = run_concurrently(
                warehouse.spark, [*staging_tasks, write_invalid_rows, count_rows]
            )
        if strict and rejected.rows:
            raise InvalidReferenceDataError(
                f"bad rows in {', '.join(name for name in raw_dfs if rejected.measures[name])}"
            )
        step.count(
            sum(read_counts.values()),
            sum(staged_counts),
            sum(read_counts.values()) - sum(staged_counts),
        )
    return [
        ReferenceCounts(
            f"raw_{name}",
            read_counts[name],
            rejected.measures[name],
            read_counts[name] - rejected.measures[name] - rows_staged,
            rows_staged,
        )
        for name, rows_staged in zip(raw_dfs, staged_counts)
    ]


def load_events(warehouse: Warehouse, raw: RawLayer) -> Step:
    """Stage the raw events that arrived after the watermark as one batch and advance the watermark."""
    with warehouse.log.step(
        EVENT_STAGING_STEP
    ) as step, warehouse.transaction() as transaction:
        watermark = warehouse.progress(STAGED_EVENTS)
        batch = raw.events(after=watermark)
        if watermark and batch.isEmpty():
            step.count(0, 0)
        else:
            existing_events = (
                warehouse.read(STAGED_EVENTS)
                if warehouse.has_rows(STAGED_EVENTS)
                else None
            )
            with scratch_scope(), bounded_tasks(warehouse.spark, batch):
                write_validated_events(
                    transaction, judge_events(batch, staged=existing_events), step
                )
    return step


def write_validated_events(
    transaction: Transaction, validated_events: DataFrame, step: Step
) -> None:
    """Append validated events to the staged or rejected table, log the row counts and advance the watermark."""
    events = validated_events.withColumn("run_id", lit(step.run_id))
    staged, rejected = transaction.append_split(
        events, "reject_reason IS NULL", STAGED_EVENTS, REJECTED_EVENTS
    )
    transaction.advance_progress(
        STAGED_EVENTS, staged.last_arrival, rejected.last_arrival
    )
    step.count(staged.rows + rejected.rows, staged.rows, rejected.rows)
