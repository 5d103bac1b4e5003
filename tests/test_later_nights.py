"""Tests for incremental loads: partial deliveries, rate changes, corrections, late master data and streaming."""

from datetime import date, datetime

import pytest

from boxclock import schema
from boxclock.cli import main
from boxclock.layers.catalog import Layers
from boxclock.operators.rows import constant_rows
from boxclock.plans import queries as loads
from boxclock.plans.compaction import MAX_NEW_PARTS
from boxclock.plans.dimensions import load_dimensions
from boxclock.plans.facts import apply_corrections, repair_facts
from boxclock.plans.ledger import enable_ledger
from boxclock.plans.runs import (
    load_event_fact,
    load_lookup_tables,
    reset,
    run_transform,
)
from boxclock.quality import queries as quality
from boxclock.reports import queries as reports
from boxclock.sources.raw import RawFolder, attach_raw_folder, get_raw_layer
from boxclock.sources.warehouse import Warehouse
from boxclock.streaming.feed import EventFeed
from boxclock.streaming.live_tables import LIVE_TABLES
from tests.support import (
    make_event,
    collect_rows,
    settings,
    small_fleet,
    make_snapshot,
    write_tables,
)

LATER = datetime(2026, 7, 1)

# The timestamp 'soon' is deliberately invalid, so the valid copy after it is rejected as a duplicate.
FIRST_EVENTS = [
    make_event(1, "E1", "DISC", "2026-03-01 10:00:00"),
    make_event(2, "E2", "GTOT", "2026-03-12 10:00:00"),
    make_event(3, "E3", "GTIN", "soon"),
    make_event(4, "E3", "GTIN", "2026-03-20 10:00:00"),
    make_event(
        5,
        "E4",
        "LOAD",
        "2026-03-02 10:00:00",
        container_no="NEW1",
        port_code="XBNEW",
        booking_ref="B2",
    ),
]


@pytest.fixture(scope="module")
def first_night(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    attach_raw_folder(
        warehouse,
        write_tables(
            tmp_path_factory.mktemp("raw"), events=FIRST_EVENTS, **small_fleet()
        ),
    )
    run_transform(warehouse, now=LATER)
    enable_ledger(warehouse)
    return warehouse


@pytest.fixture
def loaded(first_night, tmp_path):
    return first_night.branch(str(tmp_path / "branch"))


def get_layers(warehouse):
    return Layers(get_raw_layer(warehouse), warehouse)


def deliver_raw_tables(warehouse, folder, events=(), **reference):
    tables = {
        name: rows + make_snapshot(*reference.get(name, ()), at=LATER)
        for name, rows in small_fleet().items()
    }
    attach_raw_folder(
        warehouse,
        write_tables(folder / "raw", events=[*FIRST_EVENTS, *events], **tables),
    )


def collect_ledger_entries(warehouse):
    ledger_df = reports.charge_ledger(warehouse.spark, warehouse.root)
    return collect_rows(ledger_df, "run_no", "charge_type", "old_usd", "new_usd")


def process_micro_batch(warehouse, *events):
    feed = EventFeed(
        warehouse,
        get_layers(warehouse),
        "unused",
        [LIVE_TABLES["facts"], LIVE_TABLES["charges"]],
    )
    feed.process(
        constant_rows(warehouse.spark, schema.RAW_EVENTS.columns, events),
        batch_id=warehouse.version,
    )


def test_rest_of_partial_delivery_loads_into_staging_and_fact_tables(loaded, tmp_path):
    deliver_raw_tables(
        loaded, tmp_path, [make_event(6, "E5", "GTIN", "2026-03-20 10:00:00")]
    )
    load_event_fact(loaded, get_layers(loaded))
    for table in (schema.STAGED_EVENTS, schema.EVENT_FACT):
        assert collect_rows(loaded.read(table), "event_id") == [
            ("E1",),
            ("E2",),
            ("E4",),
            ("E5",),
        ]


def test_reset_preserves_ledger_and_reverses_charges(loaded):
    reset(loaded)
    assert collect_ledger_entries(loaded) == [
        (1, "DEMURRAGE", 0, 360),
        (1, "DEMURRAGE", 360, 0),
    ]


def test_late_master_data_repairs_only_affected_facts_once(loaded, tmp_path):
    master_data = {
        "container": [("NEW1", "20DC", "OWN", "2025-01-01")],
        "port": [("XBNEW", "New Port", "XB")],
    }
    deliver_raw_tables(loaded, tmp_path, **master_data)
    load_lookup_tables(loaded, Layers(RawFolder(loaded.spark, str(tmp_path / "raw"))))
    assert [
        repair_facts(loaded, get_layers(loaded)).rows_inserted for _ in range(2)
    ] == [1, 0]
    assert collect_rows(loaded.read(schema.FACT_REPAIRS).drop("run_id")) == [
        ("E4", True, True, False, False)
    ]
    repaired_df = loaded.read(schema.EVENT_FACT).filter(
        "event_id = 'E4' AND least(container_sk, port_sk) > 0"
    )
    assert collect_rows(repaired_df, "container_no", "port_code", "customer_id") == [
        ("NEW1", "XBNEW", "UNKNOWN")
    ]


def test_status_reports_check_that_failed_the_run(spark, loaded, warehouse, capsys):
    with loaded.transaction() as transaction:
        transaction.remove(
            schema.EVENT_FACT, loaded.read(schema.EVENT_FACT).filter("event_id = 'E1'")
        )
    assert main(["transform", loaded.root]) == 1
    version = Warehouse(spark, loaded.root).version
    failed_check, *other_checks = quality.warehouse_status(spark, loaded.root).collect()
    assert (
        failed_check.check_no,
        failed_check.closes_gate,
        failed_check.run_status,
    ) == (2, True, "failed")
    assert failed_check.charges_as_of == date(2026, 3, 12)
    assert [(row.severity, row.closes_gate) for row in other_checks] == [
        ("error", False)
    ] * 4 + [("warning", False)] * 9
    assert (
        main(["status", loaded.root]) == 0
        and "every staged event has a fact" in capsys.readouterr().out
    )
    assert Warehouse(spark, loaded.root).version == version
    assert quality.warehouse_status(spark, warehouse.root).collect() == []


def test_stale_feed_fails_scorecard_by_default(spark, first_night):
    fresh, stale = (
        quality.quality_scorecard(spark, first_night.root, now).first()
        for now in (LATER, None)
    )
    assert stale.warning_checks_failed == fresh.warning_checks_failed + 1


def test_cli_report_requires_as_of_date(first_night):
    with pytest.raises(SystemExit, match="needs --set as_of"):
        main(["report", "charges_as_of_date", first_night.root])


def test_rate_change_reprices_charges_closed_by_stream(spark, loaded, tmp_path):
    feed = EventFeed(loaded, get_layers(loaded), "unused", [LIVE_TABLES["charges"]])
    empty_df = spark.createDataFrame([], schema.RAW_EVENTS.ddl)
    feed.process(empty_df, 0)
    deliver_raw_tables(
        loaded, tmp_path, tariff_tier=[("DEMURRAGE", "20DC", "6", "10", "45")]
    )
    load_dimensions(loaded, Layers(get_raw_layer(loaded)), ["tariff_tier"])
    feed.process(empty_df, 1)
    assert collect_rows(get_layers(loaded).charges, "charge_type", "charge_usd") == [
        ("DEMURRAGE", 385),
        ("DETENTION", 0),
    ]
    assert collect_ledger_entries(loaded) == [
        (1, "DEMURRAGE", 0, 360),
        (3, "DEMURRAGE", 360, 385),
    ]


def test_ledger_tracks_accruing_closed_and_backdated_streaming_charges(loaded):
    process_micro_batch(
        loaded, make_event(6, "E5", "LOAD", "2026-03-19 10:00:00", booking_ref="B3")
    )
    process_micro_batch(
        loaded,
        make_event(7, "E6", "GTIN", "2026-03-20 10:00:00"),
        make_event(8, "E7", "DISC", "2026-02-28 10:00:00"),
    )
    assert collect_ledger_entries(loaded)[1:] == [
        (2, "DETENTION", 0, 25.5),
        (3, "DEMURRAGE", 360, 440),
        (3, "DETENTION", 25.5, 51),
    ]

    version = loaded.version
    assert main(["transform", loaded.root]) == 1
    assert Warehouse(loaded.spark, loaded.root).version == version

    reset(loaded)
    assert (
        sum(
            new_usd - old_usd for *_, old_usd, new_usd in collect_ledger_entries(loaded)
        )
        == 0
    )


def test_stream_preserves_earlier_corrections_and_picks_up_new_ones(loaded):
    apply_corrections(loaded, get_layers(loaded))
    # Resend the discharge event for another container, leaving the original container's cycle without a discharge.
    process_micro_batch(loaded, make_event(6, "E1", container_no="TANK1"))
    assert collect_rows(get_layers(loaded).charges, "charge_usd", "is_open") == [
        (51, False),
        (360, False),
    ]

    apply_corrections(loaded, get_layers(loaded))
    process_micro_batch(loaded)
    assert get_layers(loaded).charges.isEmpty()
    assert collect_rows(loaded.read(schema.QUARANTINE), "container_no", "issue") == [
        ("BOX1", "no DISC event")
    ]
    assert collect_ledger_entries(loaded)[2:] == [
        (3, "DEMURRAGE", 360, 0),
        (3, "DETENTION", 51, 0),
    ]


def test_stream_compacts_parts_and_still_rejects_duplicates(spark, warehouse):
    feed = EventFeed(
        warehouse, get_layers(warehouse), "unused", [LIVE_TABLES["file_scores"]]
    )
    with settings(spark, {MAX_NEW_PARTS: 2}):
        for batch_id, event_id in enumerate("ABCDA"):
            feed.process(
                spark.createDataFrame(
                    [make_event(batch_id, event_id)], schema.RAW_EVENTS.ddl
                ),
                batch_id,
            )
            assert len(warehouse.parts(schema.STAGED_EVENTS)) <= 2
    assert collect_rows(
        warehouse.read(schema.FILE_SCORES), "rows_read", "duplicates"
    ) == [(5, 1)]


def test_compact_command_compacts_all_tables(spark, loaded, capsys):
    assert main(["compact", loaded.root]) == 0
    assert "dw.dim_date: 1096 row(s)" in capsys.readouterr().out
    compacted = Warehouse(spark, loaded.root)
    assert all(len(compacted.files(table)) <= 1 for table in schema.STORED_TABLES)
    assert (
        run_transform(compacted).error_checks_failed == 0
        and len(collect_ledger_entries(compacted)) == 1
    )
