from datetime import datetime

import pytest

from boxclock.layers.catalog import Layers
from boxclock.plans.staging import (
    InvalidReferenceDataError,
    load_events,
    load_reference_data,
)
from boxclock.quality.queries import reference_defect_summary
from boxclock.schema import REFERENCE_TABLES, REJECTED_EVENTS, REJECTED_REFERENCE
from boxclock.sources.raw import RawFolder
from tests.support import (
    ARRIVAL_TIME,
    make_event,
    collect_rows,
    make_snapshot,
    write_tables,
)

EARLIER = datetime(2026, 3, 2)
PORT = ("XAONE", "Port One", "XA")


def test_reject_reasons_follow_precedence_within_and_across_batches(
    spark, warehouse, tmp_path
):
    # The invalid values are synthetic test data.
    expected_reasons = {
        make_event(1, " ", event_ts="soon", loaded_at=EARLIER): "missing key",
        make_event(2, "broken", "LOST", "soon", loaded_at=EARLIER): "invalid timestamp",
        make_event(3, "BROKEN", loaded_at=EARLIER): "duplicate in batch",
        make_event(4, "sound", " gtot ", loaded_at=EARLIER): None,
        make_event(5, "sound", None, loaded_at=EARLIER): "invalid event type",
        make_event(6, "broken"): None,
        make_event(7, " Sound "): "duplicate of loaded event",
        make_event(8, "sound"): "duplicate in batch",
    }
    raw = RawFolder(spark, write_tables(tmp_path, events=list(expected_reasons)[::-1]))
    steps = [
        load_events(warehouse, source)
        for source in (raw.before(ARRIVAL_TIME), raw, raw)
    ]
    assert [
        (step.rows_read, step.rows_inserted, step.rows_rejected) for step in steps
    ] == [(5, 1, 4), (3, 1, 2), (0, 0, 0)]
    assert collect_rows(
        Layers(raw, warehouse).verdicts, "raw_id", "reject_reason"
    ) == list(enumerate(expected_reasons.values(), start=1))
    assert (7, " Sound ") in collect_rows(
        warehouse.read(REJECTED_EVENTS), "raw_id", "original.event_id"
    )


def test_stages_latest_valid_reference_row_and_stores_rejected_rows(
    spark, warehouse, tmp_path
):
    old_snapshot = make_snapshot(
        ("XAONE", "Zulu", "XA"), ("XBTWO", "Two", "XB"), at=EARLIER
    )
    new_snapshot = make_snapshot(
        PORT,
        (" xaone", "Alpha", "xa"),
        ("xbtwo", " ", "XB"),
        ("unknown", "Nowhere", "XX"),
    )
    folder = write_tables(tmp_path, port=old_snapshot + new_snapshot)
    assert load_reference_data(warehouse, RawFolder(spark, folder), ["port"]) == [
        ("raw_port", 6, 2, 2, 2)
    ]
    assert collect_rows(warehouse.read(REFERENCE_TABLES["port"].staged)) == [
        (*PORT, ARRIVAL_TIME),
        ("XBTWO", "Two", "XB", EARLIER),
    ]
    assert collect_rows(warehouse.read(REJECTED_REFERENCE), "original.port_code") == [
        ("unknown",),
        ("xbtwo",),
    ]
    assert collect_rows(reference_defect_summary(spark, folder)) == [
        ("raw_port", ARRIVAL_TIME, name, 1) for name in ("port_code", "port_name")
    ]


@pytest.mark.parametrize("rows", [[PORT, ("XBTWO", None, "XB")], [PORT, PORT]])
def test_strict_load_fails_on_invalid_data_without_committing(
    spark, warehouse, tmp_path, rows
):
    table_names = ["port", "vessel"]
    valid_folder = write_tables(
        tmp_path / "sound", port=make_snapshot(PORT) + make_snapshot(PORT, at=EARLIER)
    )
    load_reference_data(
        warehouse, RawFolder(spark, valid_folder), table_names, strict=True
    )
    invalid_folder = write_tables(
        tmp_path / "faulty",
        port=make_snapshot(*rows),
        vessel=make_snapshot(("S1", "Ship", "0123456")),
    )
    with pytest.raises(InvalidReferenceDataError):
        load_reference_data(
            warehouse, RawFolder(spark, invalid_folder), table_names, strict=True
        )
    assert warehouse.version == 1
