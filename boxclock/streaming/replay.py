"""Replay historical events through a stream to backfill its tables before it goes live."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, xxhash64

from boxclock.session import run_concurrently
from boxclock.sources.folders import ZSTD_PARQUET_OPTIONS, Folder
from boxclock.streaming.feed import EventFeed

_SAMPLES_PER_BATCH = 500


def replay(
    feed: EventFeed,
    events: DataFrame,
    order: Sequence[str] = ("raw_id",),
    batches: int = 3,
) -> None:
    """Replay raw events unchanged through the feed in arrival ``order``, in batches of similar size.

    The stream is started and stopped for each batch, resuming from its checkpoint each time.
    The events are scanned once per batch, so they should be a materialized table.
    """
    spark = events.sparkSession

    def write_batch(batch_index: int, batch_filter: Column) -> Folder:
        # Spark ignores folders that start with an underscore, so the stream sees a file only once it is moved.
        pending_folder = Folder(spark, f"{feed.folder}/_replay/{batch_index}")
        rows = events.filter(batch_filter)
        if feed.max_bytes_per_batch:
            # A rate-limited feed may read one file at a time, so each file must cover its own contiguous range.
            rows = rows.repartitionByRange(*order)
        rows.write.options(**ZSTD_PARQUET_OPTIONS).parquet(pending_folder.path)
        return pending_folder

    write_tasks = (
        partial(write_batch, *indexed_filter)
        for indexed_filter in enumerate(_build_range_filters(events, order, batches))
    )
    for pending_folder in run_concurrently(spark, write_tasks):
        for name in pending_folder.names():
            pending_folder.move(name, Folder(spark, feed.folder), name)
        feed.catch_up()


def _build_range_filters(
    events: DataFrame, order: Sequence[str], n_ranges: int
) -> list[Column]:
    """Build filters for up to ``n_ranges`` consecutive ranges covering each row once. Sampling only affects their balance."""
    sample = (
        events.select(*order)
        .orderBy(xxhash64(*order))
        .limit(n_ranges * _SAMPLES_PER_BATCH)
    )
    key_strings = array(*(col(name).cast("string") for name in order))
    sampled_keys = [
        key
        for (key,) in sample.distinct().orderBy(*order).select(key_strings).collect()
    ]

    def is_at_or_after(boundary: Sequence[str | None]) -> Column:
        values = (
            lit(text).cast(events.schema[name].dataType).alias(name)
            for name, text in zip(order, boundary)
        )
        return struct(*order) >= struct(*values)

    split_indices = sorted(
        {len(sampled_keys) * i // n_ranges for i in range(n_ranges)} - {0}
    )
    boundary_filters = [
        lit(True),
        *(is_at_or_after(sampled_keys[index]) for index in split_indices),
        lit(False),
    ]
    return [start & ~end for start, end in zip(boundary_filters, boundary_filters[1:])]
