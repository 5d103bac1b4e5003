"""Standalone live table queries: each replays a folder of raw tables through the stream and returns the final table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxclock import schema
from boxclock.functions.dates import timestamp_literal
from boxclock.layers.catalog import ALL_LOOKUPS, read_stored_charges
from boxclock.plans.dimensions import load_dimensions
from boxclock.plans.queries import ARRIVAL_CUTOFFS, create_scratch_warehouse
from boxclock.plans.runs import run_transform
from boxclock.plans.staging import load_reference_data
from boxclock.session import run_concurrently
from boxclock.sources.folders import create_scratch_folder
from boxclock.sources.warehouse import Warehouse
from boxclock.streaming.feed import EventFeed
from boxclock.streaming.live_tables import LIVE_TABLES
from boxclock.streaming.replay import replay


def stream_event_staging(spark: SparkSession, path: str) -> DataFrame:
    """Validate and deduplicate the feed per delivery, and return every raw row's outcome."""
    warehouse, layers = create_scratch_warehouse(spark, path)
    feed = EventFeed(warehouse, layers, create_scratch_folder(spark), per_delivery=True)
    replay(feed, layers.raw.events(), order=["loaded_at", "raw_id"])
    return layers.verdicts.selectExpr(
        "raw_id", "event_id", "coalesce(reject_reason, 'staged') AS outcome"
    )


def stream_event_fact_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Upsert events into the fact table, resolving each against the dimensions as it arrives."""
    warehouse = _run_stream(
        spark, path, "facts", ["container", *ALL_LOOKUPS], ["shipment", "voyage"]
    )
    return warehouse.read(schema.EVENT_FACT).select(*schema.FACT_COLUMNS)


def stream_charge_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Incrementally update cycles and their charges, correcting or retracting charges when late events arrive."""
    dimensions = ["container", "port", "customer", "tariff_tier"]
    warehouse = _run_stream(spark, path, "charges", dimensions, ["shipment"])
    return (
        read_stored_charges(warehouse)
        .select(*schema.OPEN_CHARGES.columns)
        .drop("container_type", "owner_type")
    )


def stream_container_status(spark: SparkSession, path: str) -> DataFrame:
    """Track the latest location and status of each container."""
    return _run_stream(spark, path, "container_status", ["container", "port"]).read(
        schema.CONTAINER_STATUS
    )


def stream_port_daily_activity(spark: SparkSession, path: str) -> DataFrame:
    """Compute move counts and the empty container surplus per port and event date."""
    return _run_stream(spark, path, "port_activity", ["port"]).read(
        schema.PORT_ACTIVITY
    )


def stream_sequence_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Raise an alert as soon as two events for the same booking conflict."""
    return _run_stream(spark, path, "sequence_alerts").read(schema.SEQUENCE_ALERTS)


def stream_feed_monitor(spark: SparkSession, path: str) -> DataFrame:
    """Compute data quality counts for each incoming file and flag those that exceed the reject threshold."""
    return _run_stream(spark, path, "file_scores").read(schema.FILE_SCORES)


def _run_stream(
    spark: SparkSession,
    path: str,
    live_table: str,
    dimensions: Sequence[str] = (),
    reference_tables: Sequence[str] = (),
) -> Warehouse:
    """Materialize the live table's static inputs to avoid recomputing them in every batch, then replay the events."""
    warehouse, layers = create_scratch_warehouse(spark, path, lookups=dimensions)
    load_tasks = (
        [partial(load_reference_data, warehouse, layers.raw, reference_tables)]
        if reference_tables
        else []
    )
    load_tasks += (
        [partial(load_dimensions, warehouse, layers, dimensions)] if dimensions else []
    )
    run_concurrently(spark, load_tasks)
    replay(
        EventFeed(
            warehouse, layers, create_scratch_folder(spark), [LIVE_TABLES[live_table]]
        ),
        layers.raw.events(),
    )
    return warehouse
