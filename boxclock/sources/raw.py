"""The raw layer: landed events and reference snapshots, with all business columns stored as strings."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from boxclock.functions.dates import timestamp_literal
from boxclock.schema import LANDED_EVENTS, RAW_EVENTS, REFERENCE_TABLES, RUN_LOG, Table
from boxclock.sources.folders import Folder
from boxclock.sources.warehouse import ArrivalOffset, Warehouse

ATTACHED_FOLDER = "raw.folder"


class RawLayer(Protocol):
    """Interface for reading the raw input of a load."""

    def events(self, after: ArrivalOffset | None = None) -> DataFrame:
        """Return raw events, optionally only those that arrived after the given offset."""

    def reference(self, name: str) -> DataFrame:
        """Return all snapshots of a reference table."""


@dataclass(frozen=True)
class RawFolder:
    """Tables landed by an external system: ``raw_container_event.parquet``, ``raw_port.parquet``, etc.

    They are read in place and never modified. If set, ``feed`` overrides the folder's events.
    Reference tables listed in ``oldest_only`` are filtered to their earliest snapshot.
    """

    spark: SparkSession
    path: str
    feed: DataFrame | None = None
    oldest_only: Collection[str] = ()

    def events(self, after: ArrivalOffset | None = None) -> DataFrame:
        events = self.read(RAW_EVENTS) if self.feed is None else self.feed
        return events if after is None else events.filter(after.is_before_row())

    def reference(self, name: str) -> DataFrame:
        reference_df = self.read(REFERENCE_TABLES[name].raw)
        return (
            get_oldest_snapshot(reference_df)
            if name in self.oldest_only
            else reference_df
        )

    def before(self, cutoff: datetime) -> RawFolder:
        """Return a copy with events filtered to those loaded before ``cutoff``."""
        return replace(
            self,
            feed=self.events().filter(col("loaded_at") < timestamp_literal(cutoff)),
        )

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.path}/{table.name.replace('.', '_')}.parquet"
        )


@dataclass(frozen=True)
class LandedTables:
    """The raw tables written to a warehouse by file ingestion."""

    warehouse: Warehouse

    def events(self, after: ArrivalOffset | None = None) -> DataFrame:
        return self.warehouse.read(LANDED_EVENTS, after).drop("line_no")

    def reference(self, name: str) -> DataFrame:
        return self.warehouse.read(REFERENCE_TABLES[name].raw)


def attach_raw_folder(warehouse: Warehouse, path: str) -> None:
    """Register a folder of raw tables as the warehouse's raw layer, without copying it."""
    with warehouse.transaction() as transaction:
        transaction.set_mark(
            ATTACHED_FOLDER, Folder(warehouse.spark, path).qualified_path
        )


def get_raw_layer(warehouse: Warehouse) -> RawLayer:
    """Return the attached raw folder if there is one, otherwise the warehouse's landed tables."""
    attached_path = warehouse.mark(ATTACHED_FOLDER)
    return (
        RawFolder(warehouse.spark, attached_path)
        if attached_path
        else LandedTables(warehouse)
    )


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a warehouse's audit log, falling back to the ``etl_run_log`` table in a folder of raw tables."""
    log = Warehouse(spark, path).log
    return log.read() if log.last_run_id else RawFolder(spark, path).read(RUN_LOG)


def get_oldest_snapshot(reference_df: DataFrame) -> DataFrame:
    """Return the earliest snapshot of a raw reference table."""
    return reference_df.filter(
        col("loaded_at") == reference_df.agg(F.min("loaded_at")).scalar()
    )


def split_snapshots(reference_df: DataFrame) -> dict[datetime, DataFrame]:
    """Split a raw reference table into snapshots keyed by load time, oldest first.

    Only the timestamps are collected to the driver.
    """
    load_times = sorted(
        ts for (ts,) in reference_df.select("loaded_at").distinct().collect()
    )
    return {
        ts: reference_df.filter(col("loaded_at") == timestamp_literal(ts))
        for ts in load_times
    }
