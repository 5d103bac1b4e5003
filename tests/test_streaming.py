from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from boxclock import schema
from boxclock.cli import main
from boxclock.layers.catalog import Layers, read_stored_charges
from boxclock.plans.staging import load_events
from boxclock.sources.raw import LandedTables, RawFolder
from boxclock.sources.warehouse import Warehouse
from boxclock.streaming.feed import EventFeed, LiveTable
from boxclock.streaming.live_tables import LIVE_TABLES
from tests.support import (
    make_event,
    collect_rows,
    small_fleet,
    write_reference_files,
    write_rows,
    write_tables,
)


def write_event_file(folder, *events):
    write_rows(folder / f"{events[0][0]}.parquet", schema.RAW_EVENTS, events)


def create_event_feed(warehouse, folder, *live_tables, **options):
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return EventFeed(
        reopened,
        Layers(LandedTables(reopened), reopened),
        str(folder),
        live_tables,
        **options,
    )


def test_late_events_repair_and_invalidate_cycles(spark, warehouse, tmp_path):
    folder = tmp_path / "feed"
    command = [
        "stream",
        warehouse.root,
        "--feed",
        str(folder),
        "--reference",
        write_reference_files(tmp_path / "master", small_fleet()),
    ]

    def ingest_and_collect_state(*events):
        write_event_file(folder, *events)
        assert main(command) == 0
        reopened = Warehouse(spark, warehouse.root)
        return (
            collect_rows(
                read_stored_charges(reopened),
                "booking_ref",
                "charge_type",
                "charge_days",
                "charge_usd",
            ),
            collect_rows(reopened.read(schema.QUARANTINE), "booking_ref", "issue"),
            collect_rows(
                reopened.read(schema.SEQUENCE_ALERTS), "early_event_id", "late_event_id"
            ),
            collect_rows(reopened.read(schema.CONTAINER_STATUS), "status", "events"),
        )

    assert ingest_and_collect_state(
        make_event(1, "E1", "DISC", "2026-03-01 10:00:00", booking_ref="QUIET"),
        make_event(2, "E2", "DISC", "2026-03-02 10:00:00", booking_ref="BREAKS"),
        make_event(3, "E3", "GTOT", "2026-03-06 10:00:00", booking_ref="MENDS"),
    ) == (
        [("BREAKS", "DEMURRAGE", 5, 0), ("QUIET", "DEMURRAGE", 6, 40)],
        [("MENDS", "no DISC event")],
        [],
        [("with customer", 3)],
    )
    assert ingest_and_collect_state(
        make_event(4, "E4", "GTOT", "2026-03-01 10:00:00", booking_ref="BREAKS"),
        make_event(5, "E5", "DISC", "2026-02-28 10:00:00", booking_ref="MENDS"),
        make_event(6, "E6", "LOAD", "2026-03-08 10:00:00", container_no="UNLISTED"),
    ) == (
        [
            ("MENDS", "DEMURRAGE", 7, 80),
            ("MENDS", "DETENTION", 3, 0),
            ("QUIET", "DEMURRAGE", 8, 120),
        ],
        [("BREAKS", "GTOT before DISC")],
        [("E4", "E2")],
        [("with customer", 5)],
    )


def test_exactly_once_processing_after_batch_failure_and_replay(
    spark, warehouse, tmp_path
):
    def fail(_):
        raise OSError("storage went away")

    folder = tmp_path / "feed"
    write_event_file(folder, make_event(1, "E1"), make_event(2, "E1"))
    with pytest.raises(StreamingQueryException, match="storage went away"):
        create_event_feed(
            warehouse, folder, LIVE_TABLES["file_scores"], LiveTable("failing", fail)
        ).catch_up()
    feed = create_event_feed(warehouse, folder, LIVE_TABLES["file_scores"])
    assert not feed.warehouse.has_rows(schema.STAGED_EVENTS)
    feed.catch_up()
    feed.process(spark.read.parquet(str(folder)), batch_id=0)
    assert collect_rows(
        feed.warehouse.read(schema.FILE_SCORES), "rows_read", "duplicates"
    ) == [(2, 1)]


def test_stream_resumes_from_batch_load(spark, warehouse, tmp_path):
    load_events(
        warehouse,
        RawFolder(
            spark,
            write_tables(
                tmp_path / "raw", events=[make_event(1, "E1"), make_event(2, "E1")]
            ),
        ),
    )
    write_event_file(
        tmp_path / "feed",
        make_event(3, "E1"),
        make_event(4, "E2", "GTOT", "2026-03-01 09:00:00"),
    )
    feed = create_event_feed(
        warehouse,
        tmp_path / "feed",
        LIVE_TABLES["file_scores"],
        LIVE_TABLES["sequence_alerts"],
    )
    feed.catch_up()
    assert collect_rows(
        feed.warehouse.read(schema.FILE_SCORES), "rows_read", "duplicates"
    ) == [(4, 2)]
    assert collect_rows(
        feed.warehouse.read(schema.SEQUENCE_ALERTS), "early_event_id", "seconds_apart"
    ) == [("E2", 3600)]


def test_splitting_delivery_across_micro_batches_preserves_reject_reasons(
    warehouse, tmp_path
):
    # The timestamp 'soon' is deliberately invalid.
    folder = tmp_path / "feed"
    earlier = datetime(2026, 3, 2)
    batches = (
        [
            make_event(1, "A", loaded_at=earlier),
            make_event(2, "B", event_ts="soon", loaded_at=earlier),
        ],
        [
            make_event(3, "A", loaded_at=earlier),
            make_event(4, "B", loaded_at=earlier),
            make_event(5, "A"),
            make_event(6, "B"),
        ],
    )
    for batch in batches:
        write_event_file(folder, *batch)
        feed = create_event_feed(warehouse, folder, per_delivery=True)
        feed.catch_up()
    expected_reasons = [
        None,
        "invalid timestamp",
        "duplicate in batch",
        "duplicate in batch",
        "duplicate of loaded event",
        None,
    ]
    assert collect_rows(feed.layers.verdicts, "raw_id", "reject_reason") == list(
        enumerate(expected_reasons, start=1)
    )
