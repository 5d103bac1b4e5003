"""Load the dimensions: insert new members and apply SCD Type 1 or Type 2 changes. Rows are never deleted."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from boxclock.functions.dates import timestamp_literal
from boxclock.layers import dimensions
from boxclock.layers.catalog import Layers
from boxclock.layers.reference import stage_reference
from boxclock.operators.lookups import without_keys_in
from boxclock.operators.merge import get_upsert_rows
from boxclock.operators.rows import union_by_name
from boxclock.schema import (
    DIM_CONTAINER,
    DIM_DATE,
    EVENT_FACT,
    SCD1_DIMENSIONS,
    REFERENCE_TABLES,
    UNKNOWN,
    UNKNOWN_KEY,
    Table,
)
from boxclock.session import run_concurrently
from boxclock.sources.folders import materialize
from boxclock.sources.raw import RawLayer, split_snapshots
from boxclock.sources.warehouse import Transaction, Warehouse

DIMENSIONS = {"date": DIM_DATE, **SCD1_DIMENSIONS, "container": DIM_CONTAINER}


class DimensionChanges(NamedTuple):
    """Change counts for one dimension load, excluding the unknown member."""

    inserted: int
    overwritten: int = 0
    versions_closed: int = 0
    versions_opened: int = 0

    @property
    def rows_written(self) -> int:
        return self.inserted + self.overwritten + self.versions_closed


def surrogate_key(dimension: Table) -> str:
    """Return the name of a dimension's surrogate key, which is its first column."""
    return next(iter(dimension.columns))


def load_dimensions(
    warehouse: Warehouse, layers: Layers, names: Collection[str] = tuple(DIMENSIONS)
) -> dict[str, DimensionChanges]:
    """Merge the staged rows into the named dimensions. The load is atomic and idempotent."""
    with warehouse.log.step(
        "dw.load_dimensions"
    ) as step, warehouse.transaction() as transaction:

        def load_dimension(name: str) -> DimensionChanges:
            if name == "date":
                # Skip events already in the fact table: their dates were added before they were loaded.
                fact_watermark = (
                    warehouse.progress(EVENT_FACT)
                    if warehouse.has_rows(DIM_DATE)
                    else None
                )
                return add_missing_days(
                    transaction, layers.staged_after(fact_watermark)
                )
            if name == "container":
                return merge_containers(
                    transaction,
                    layers.reference("container_change"),
                    layers.reference("container"),
                )
            return merge_members(transaction, name, layers.reference(name))

        changes = run_concurrently(
            warehouse.spark, (partial(load_dimension, name) for name in names)
        )
        step.count(
            sum(c.versions_opened for c in changes),
            sum(c.inserted + c.overwritten for c in changes),
        )
    return dict(zip(names, changes))


def replay_member_snapshots(warehouse: Warehouse, raw: RawLayer, name: str) -> None:
    """Merge a table's snapshots in chronological order, so the dimension records when each member changed."""
    _replay_snapshots(
        warehouse,
        raw,
        name,
        lambda transaction, staged: merge_members(transaction, name, staged),
    )


def replay_container_changes(warehouse: Warehouse, raw: RawLayer) -> None:
    """Apply the container change snapshots in chronological order, as successive daily loads would."""
    containers = materialize(
        stage_reference(raw.reference("container"), REFERENCE_TABLES["container"])
    )
    _replay_snapshots(
        warehouse,
        raw,
        "container_change",
        partial(merge_containers, containers=containers),
    )


def _replay_snapshots(
    warehouse: Warehouse,
    raw: RawLayer,
    name: str,
    merge_fn: Callable[[Transaction, DataFrame], DimensionChanges],
) -> None:
    """Stage and merge each snapshot, resuming from the watermark. If there are none, merge an empty snapshot."""
    rows = raw.reference(name)
    watermark_name = f"raw.{name}.merged"
    if watermark := warehouse.watermark(watermark_name):
        rows = rows.filter(col("loaded_at") >= timestamp_literal(watermark))
    for loaded_at, snapshot in (split_snapshots(rows) or {None: rows}).items():
        with warehouse.log.step(
            f"dw.merge_snapshot:{name}"
        ) as step, warehouse.transaction() as transaction:
            changes = merge_fn(
                transaction, stage_reference(snapshot, REFERENCE_TABLES[name])
            )
            transaction.advance_watermark(watermark_name, loaded_at)
            step.count(changes.versions_opened, changes.inserted + changes.overwritten)


def add_missing_days(transaction: Transaction, events: DataFrame) -> DimensionChanges:
    """Insert missing dates into the date dimension, covering both ``events`` and the planned date range."""
    missing_dates = without_keys_in(
        dimensions.calendar(events), transaction.warehouse.read(DIM_DATE), DIM_DATE.key
    )
    return DimensionChanges(
        transaction.append(
            DIM_DATE, missing_dates, days="count_if(date_key > 0)"
        ).measures["days"]
    )


def merge_members(
    transaction: Transaction, name: str, staged: DataFrame
) -> DimensionChanges:
    """Upsert staged rows into an SCD Type 1 dimension. Updated members keep their surrogate keys."""
    warehouse = transaction.warehouse
    source = REFERENCE_TABLES[name]
    table = SCD1_DIMENSIONS[name]
    sk_column = surrogate_key(table)
    incoming = dimensions.with_unknown_member(staged, name).withColumnRenamed(
        "loaded_at", "updated_at"
    )
    upserts = get_upsert_rows(
        warehouse.read(table), incoming, table.key, source.attributes, kept=[sk_column]
    )
    result = transaction.upsert(
        table,
        upserts.withColumn(sk_column, _assign_surrogate_key(warehouse, table)),
        overwrites="updates > 0",
        inserted=f"count_if(updates = 0 AND {sk_column} > 0)",
        last_key=f"max({sk_column})",
    )
    _update_last_key(transaction, table, result.measures["last_key"])
    return DimensionChanges(result.measures["inserted"], result.measures["overwritten"])


def merge_containers(
    transaction: Transaction, changes: DataFrame, containers: DataFrame
) -> DimensionChanges:
    """Insert initial versions for new containers and apply SCD Type 2 changes dated after the current version.

    Closed versions are immutable, so backdated changes are ignored.
    """
    warehouse = transaction.warehouse
    current = warehouse.read(DIM_CONTAINER).filter(
        f"is_current AND container_sk <> {UNKNOWN_KEY}"
    )
    initial_versions = dimensions.build_initial_versions(containers).join(
        current, "container_no", "left_anti"
    )
    versions = dimensions.apply_container_changes(
        union_by_name(current, initial_versions), changes
    )
    upserts = versions.filter("container_sk IS NULL OR NOT is_current")
    if not warehouse.has_rows(DIM_CONTAINER):
        upserts = dimensions.with_unknown_container(upserts)
    last_key = _get_last_key(warehouse, DIM_CONTAINER)
    result = transaction.upsert(
        DIM_CONTAINER,
        upserts.withColumn(
            "container_sk", _assign_surrogate_key(warehouse, DIM_CONTAINER)
        ),
        overwrites=f"container_sk BETWEEN 1 AND {last_key}",
        inserted=f"count_if(container_sk > {last_key})",
        opened=f"count_if(container_sk > {last_key} AND version_no > 1)",
        last_key="max(container_sk)",
    )
    counts = result.measures
    _update_last_key(transaction, DIM_CONTAINER, counts["last_key"])
    return DimensionChanges(
        counts["inserted"],
        versions_closed=counts["overwritten"],
        versions_opened=counts["opened"],
    )


def _get_last_key(warehouse: Warehouse, table: Table) -> int:
    return warehouse.mark(f"{table.name}.last_key", 0)


def _update_last_key(
    transaction: Transaction, table: Table, max_written_key: int | None
) -> None:
    if (max_written_key or 0) > _get_last_key(transaction.warehouse, table):
        transaction.set_mark(f"{table.name}.last_key", max_written_key)


def _assign_surrogate_key(warehouse: Warehouse, table: Table) -> Column:
    """Return the existing key, or a new one above all earlier keys. New keys have gaps but avoid a global sort."""
    new_key = f"{_get_last_key(warehouse, table) + 1} + monotonically_increasing_id()"
    return expr(
        f"IF({table.key[0]} = '{UNKNOWN}', {UNKNOWN_KEY}, coalesce({surrogate_key(table)}, {new_key}))"
    )
