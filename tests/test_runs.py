"""End-to-end tests that run the pipeline on source files through the CLI."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from boxclock import schema
from boxclock.cli import main
from boxclock.layers.catalog import Layers
from boxclock.plans.facts import apply_corrections
from boxclock.sources.raw import LandedTables, attach_raw_folder, get_raw_layer
from boxclock.sources.warehouse import Warehouse
from tests.support import (
    make_event,
    collect_rows,
    small_fleet,
    write_csv,
    write_reference_files,
)

DELIVERIES = {
    "2026-03-01": [make_event(0, "E1", "DISC", "2026-03-01 10:00:00")],
    "2026-03-12": [
        make_event(0, "E2", "GTOT", "2026-03-12 10:00:00"),
        make_event(0, "E2", "GTOT", "2026-03-11 10:00:00"),
    ],
    "2026-03-20": [make_event(0, "E3", "GTIN", "2026-03-20 10:00:00")],
}
FIRST_CHARGES = [("DEMURRAGE", False, 360), ("DETENTION", True, 0)]


@pytest.fixture(scope="module")
def first_night(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("night")
    for day, events in DELIVERIES.items():
        write_csv(
            folder / "events" / f"events_{day}.csv",
            schema.EVENT_FIELDS,
            [row[1:-2] for row in events],
        )
    input_args = [
        "--events",
        str(folder / "events"),
        "--reference",
        write_reference_files(folder / "master", small_fleet()),
    ]
    assert (
        main(
            [
                "daily",
                str(folder / "warehouse"),
                *input_args,
                "--last-day",
                "2026-03-12",
            ]
        )
        == 0
    )
    return SimpleNamespace(
        warehouse=Warehouse(spark, str(folder / "warehouse")), inputs=input_args
    )


@pytest.fixture
def loaded(first_night, tmp_path):
    return first_night.warehouse.branch(str(tmp_path / "branch"))


def reopen(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def charges(warehouse):
    return collect_rows(
        reopen(warehouse).read(schema.CHARGE_FACT),
        "charge_type",
        "is_open",
        "charge_usd",
    )


def test_daily_run_is_incremental_and_idempotent(first_night, loaded, capsys):
    assert charges(loaded) == FIRST_CHARGES
    for new_event_count in (1, 0):
        assert main(["daily", loaded.root, *first_night.inputs]) == 0
        output = capsys.readouterr().out
        assert (
            f"dw.load_fact_container_event: success, {new_event_count} read, {new_event_count} inserted"
            in output
        )
        assert "5 error checks passed" in output
        assert charges(loaded) == [("DEMURRAGE", False, 360), ("DETENTION", False, 51)]
    assert reopen(loaded).read(schema.CHECK_RESULTS).count() == 3 * 14


def test_run_without_event_files_fails_before_loading(first_night, warehouse):
    assert (
        main(["daily", warehouse.root, *first_night.inputs, "--last-day", "2025-01-01"])
        == 1
    )
    assert reopen(warehouse).version == 0


def test_missing_fact_fails_run_before_pricing(loaded):
    with loaded.transaction() as transaction:
        transaction.remove(
            schema.EVENT_FACT, loaded.read(schema.EVENT_FACT).filter("event_id = 'E1'")
        )
    assert main(["transform", loaded.root]) == 1
    reopened = reopen(loaded)
    assert charges(reopened) == FIRST_CHARGES
    failed_checks_df = reopened.read(schema.CHECK_RESULTS).filter(
        "severity = 'error' AND status = 'fail'"
    )
    assert collect_rows(failed_checks_df, "check_no") == [(2,)]
    assert collect_rows(reopened.read(schema.QUARANTINE), "issue") == [
        ("no DISC event",)
    ]
    assert collect_rows(
        reopened.log.read().filter("status = 'failed'"), "step_name"
    ) == [("dq.run_checks",), ("etl.run_transform",)]


def test_apply_corrections_is_idempotent(loaded):
    apply_corrections(loaded, Layers(LandedTables(loaded), loaded))
    corrected_parts = loaded.parts(schema.EVENT_FACT)
    apply_corrections(loaded, Layers(LandedTables(loaded), loaded))
    assert loaded.parts(schema.EVENT_FACT) == corrected_parts
    facts = collect_rows(
        loaded.read(schema.EVENT_FACT), "event_id", "event_ts", "updates"
    )
    assert facts == [
        ("E1", datetime(2026, 3, 1, 10), 0),
        ("E2", datetime(2026, 3, 11, 10), 1),
    ]


def test_reset_preserves_only_unknown_members_date_dimension_and_check_history(loaded):
    assert main(["reset", loaded.root]) == 0
    reset_warehouse = reopen(loaded)
    for table in (schema.DIM_DATE, schema.CHECK_RESULTS):
        assert reset_warehouse.parts(table) == loaded.parts(table)
    for table in (
        schema.LANDED_EVENTS,
        schema.FILE_MANIFEST,
        schema.STAGED_EVENTS,
        schema.EVENT_FACT,
        schema.CHARGE_FACT,
    ):
        assert (
            not reset_warehouse.has_rows(table)
            and reset_warehouse.progress(table) is None
        )
    assert collect_rows(
        reset_warehouse.read(schema.SCD1_DIMENSIONS["port"]), "port_sk"
    ) == [(-1,)]


def test_reset_preserves_raw_folder_path(warehouse, awkward):
    attach_raw_folder(warehouse, awkward)
    assert main(["reset", warehouse.root]) == 0
    assert get_raw_layer(reopen(warehouse)).path.endswith(awkward)


def test_pricing_before_charge_start_fails_checks_unless_quality_gate_is_disabled(
    loaded,
):
    assert main(["price", loaded.root, "--as-of", "2026-03-05"]) == 0
    assert main(["check", loaded.root]) == 1
    assert main(["check", loaded.root, "--no-gate"]) == 0


def test_backfill_reports_loaded_files_and_missing_days(first_night, loaded, capsys):
    assert (
        main(
            [
                "backfill",
                loaded.root,
                *first_night.inputs[:2],
                "--first-day",
                "2026-03-12",
            ]
        )
        == 0
    )
    assert "1 file(s) loaded, 7 day(s) without a file" in capsys.readouterr().out


def test_report_accepts_only_known_parameters(first_night, capsys):
    assert (
        main(
            [
                "report",
                "charges_as_of_date",
                first_night.warehouse.root,
                "--set",
                "as_of=2026-03-19",
            ]
        )
        == 0
    )
    assert "25.50" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no parameter"):
        main(
            [
                "report",
                "charges_as_of_date",
                first_night.warehouse.root,
                "--set",
                "day=2026-03-19",
            ]
        )
