"""Stream raw event files from a folder, stage each micro-batch and apply it to the live tables.

All tables of a micro-batch are committed atomically with its batch id, so replaying a batch after
a restart is idempotent. There is no event-time watermark: events may be months late and none may
be dropped. State is therefore stored in warehouse tables, which also lets reports query it and
lets a stream take over from batch loads.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boxclock.layers.catalog import LAST_STREAM_BATCH, Layers
from boxclock.layers.staging import DUPLICATE_IN_BATCH, judge_deliveries, judge_events
from boxclock.operators.rows import union_by_name
from boxclock.plans.compaction import compact_if_due
from boxclock.plans.staging import write_validated_events
from boxclock.schema import RAW_EVENTS, REJECTED_EVENTS, STAGED_EVENTS
from boxclock.session import run_concurrently
from boxclock.sources.folders import scratch_scope
from boxclock.sources.run_log import Step
from boxclock.sources.warehouse import Transaction, Warehouse

_CHECKPOINT = "stream.checkpoint"


@dataclass(frozen=True)
class StagedBatch:
    """The rows that a live table has not processed yet, plus the staged events that it processed ``earlier``.

    Reads from the warehouse still return the state before this batch.
    """

    transaction: Transaction
    layers: Layers
    step: Step
    earlier: DataFrame
    staged: DataFrame
    rejected: DataFrame

    @property
    def warehouse(self) -> Warehouse:
        return self.transaction.warehouse


@dataclass(frozen=True)
class LiveTable:
    """An update that runs in every micro-batch. Its progress is stored under its ``name``."""

    name: str
    update: Callable[[StagedBatch], None]


@dataclass(frozen=True)
class EventFeed:
    """A stream over the raw event Parquet files that land under ``folder`` in arrival order.

    By default only the first row for an event id can be staged. With ``per_delivery``, each
    delivery is validated as a separate batch, so a later delivery can correct a rejected event.
    A live table that is new, or was temporarily omitted, is backfilled in the next batch.
    """

    warehouse: Warehouse
    layers: Layers
    folder: str
    live_tables: Sequence[LiveTable] = ()
    per_delivery: bool = False
    max_bytes_per_batch: int | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the stream from its checkpoint. Without an ``interval``, stop once all available files are processed."""
        reader = self.warehouse.spark.readStream.schema(RAW_EVENTS.ddl).option(
            "recursiveFileLookup", True
        )
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        writer = reader.parquet(self.folder).writeStream.foreachBatch(self.process)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self._checkpoint()).start()

    def catch_up(self) -> None:
        """Process all currently available files, then stop."""
        self.start().awaitTermination()

    def process(self, raw_events: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to all tables, unless it has already been committed."""
        warehouse = self.warehouse
        if batch_id <= warehouse.mark(LAST_STREAM_BATCH, -1):
            return
        with warehouse.log.step(
            "stream.load_batch"
        ) as step, warehouse.transaction() as transaction:
            with scratch_scope():
                write_validated_events(transaction, self._judge(raw_events), step)
            updates = (
                partial(self._update, table, transaction, step)
                for table in self.live_tables
            )
            run_concurrently(warehouse.spark, updates)
            transaction.set_mark(LAST_STREAM_BATCH, batch_id)
        compact_if_due(warehouse)

    def _judge(self, raw_events: DataFrame) -> DataFrame:
        staged = self.warehouse.read(STAGED_EVENTS)
        # Skip rejected duplicates and null ids: they do not affect deduplication and can be very numerous.
        is_relevant = (
            f"event_id IS NOT NULL AND reject_reason <> '{DUPLICATE_IN_BATCH}'"
        )
        rejected = self.warehouse.read(REJECTED_EVENTS).filter(is_relevant)
        if self.per_delivery:
            return judge_deliveries(raw_events, staged=staged, rejected=rejected)
        return judge_events(
            raw_events,
            seen=union_by_name(staged.select("event_id"), rejected.select("event_id")),
        )

    def _update(self, table: LiveTable, transaction: Transaction, step: Step) -> None:
        processed, staged = transaction.consume(STAGED_EVENTS, table.name)
        _, rejected = transaction.consume(REJECTED_EVENTS, table.name)
        table.update(
            StagedBatch(transaction, self.layers, step, processed, staged, rejected)
        )

    def _checkpoint(self) -> str:
        """Return the checkpoint path. Its name is stored in the warehouse, so a warehouse reset also resets the stream."""
        if self.warehouse.mark(_CHECKPOINT) is None:
            with self.warehouse.transaction() as transaction:
                transaction.set_mark(
                    _CHECKPOINT, f"from-version-{self.warehouse.version}"
                )
        return f"{self.warehouse.root}/checkpoints/{self.warehouse.mark(_CHECKPOINT)}"
