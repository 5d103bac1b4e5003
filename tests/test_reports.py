"""Tests for edge cases missing from the sample data: exact ties and integrity violations a valid load never produces."""

from boxclock.layers.catalog import Layers
from boxclock.operators.rows import constant_rows
from boxclock.plans.facts import load_charges
from boxclock.plans.runs import load_event_fact
from boxclock.quality.integrity import check_history_integrity, check_key_integrity
from boxclock.schema import CHARGE_FACT, EVENT_FACT, SCD1_DIMENSIONS
from boxclock.sources.raw import RawFolder
from tests.support import make_event, collect_rows, small_fleet, write_tables


def test_detects_invalid_scd2_history(spark):
    columns = {
        "container_no": "string",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    }
    versions = [
        ("GAP", "2026-01-01", "2026-02-01", False),
        ("GAP", "2026-02-02", None, True),
        ("TWICE CURRENT", "2026-01-01", None, True),
        ("TWICE CURRENT", "2026-02-01", None, True),
        ("EMPTY", "2026-01-01", "2026-01-01", False),
    ]
    assert collect_rows(
        check_history_integrity(constant_rows(spark, columns, versions))
    ) == [(5, 3, 2, 2, 1, 1, 2)]


def test_detects_duplicate_and_orphaned_keys(spark, warehouse, tmp_path):
    layers = Layers(
        RawFolder(
            spark,
            write_tables(
                tmp_path / "raw", events=[make_event(1, "E1")], **small_fleet()
            ),
        ),
        warehouse,
    )
    load_event_fact(warehouse, layers)
    load_charges(warehouse, layers)
    with warehouse.transaction() as transaction:
        transaction.append(EVENT_FACT, layers.facts)
        transaction.append(CHARGE_FACT, warehouse.read(CHARGE_FACT))
        transaction.remove(SCD1_DIMENSIONS["port"], layers.facts)
    violations = collect_rows(check_key_integrity(layers).filter("violations > 0"))
    assert violations == [
        ("charge_key", 2, 1),
        ("charge_members", 2, 2),
        ("fact_key", 2, 1),
        ("fact_members", 2, 2),
    ]
