"""Test reports on small event datasets against manually calculated results.

With the tariff of `small_fleet`, a stay of 6, 7, 8 or 12 days costs 40, 80, 120 or 360.
"""

from datetime import date
from decimal import Decimal

import pytest

from boxclock.quality import queries as quality
from boxclock.reports import queries as reports
from tests.support import (
    make_event,
    collect_rows,
    small_fleet,
    make_snapshot,
    write_tables,
)


def tables(folder, moves, **reference_overrides):
    """Write events built from `moves`, along with the `small_fleet` reference tables and any overrides.

    Each move is a tuple of booking reference, event type, event time in 2026 (time of day
    defaults to 10:00:00) and an optional dict of additional event fields.
    """
    events = [
        make_event(
            index,
            f"E{index:02d}",
            event_type,
            f"2026-{event_time} 10:00:00"[:19],
            booking_ref=booking_ref,
            **dict(*extra_fields),
        )
        for index, (booking_ref, event_type, event_time, *extra_fields) in enumerate(
            moves
        )
    ]
    return write_tables(folder, events=events, **small_fleet() | reference_overrides)


def get_schema_ddl(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def create_shipments_snapshot(count):
    return make_snapshot(
        *(
            (f"B{n}", f"C{n}", "BOX1", "V1", "XAONE", "XAONE")
            for n in range(1, count + 1)
        )
    )


@pytest.fixture(scope="module")
def five_stays(tmp_path_factory):
    stays = {
        "B1": ("01-01", "01-08"),
        "B2": ("01-01", "01-07"),
        "B5": ("03-01", "03-02"),
    }
    stays |= dict.fromkeys(["B3", "B4"], ("03-01", "03-06"))
    moves = [
        (booking_ref, event_type, day)
        for booking_ref, (start, end) in stays.items()
        for event_type, day in (("DISC", start), ("GTOT", end), ("GTIN", end))
    ]
    customers = make_snapshot(*((f"C{n}", f"Name {n}", "Toys") for n in range(1, 6)))
    return tables(
        tmp_path_factory.mktemp("stays"),
        moves,
        customer=customers,
        shipment=create_shipments_snapshot(5),
    )


def test_idle_time_counts_minute_boundaries_and_breaks_ties_by_id(spark, tmp_path):
    unknown_port_fields = {"container_no": "TANK1", "port_code": "NOWHERE"}
    moves = [
        *(("B1", "GTIN", "03-01 10:00:59"), ("B2", "LOAD", "03-02 22:00:00")),
        *(("B2", "GTIN", "03-10"), ("B3", "DISC", "03-11"), ("B3", "LOAD", "03-12")),
        *(("B3", "GTIN", "03-20"), ("B4", "LOAD", "03-20")),
        *(("B5", "LOAD", "03-25"), ("B4", "GTIN", "03-25")),
        *(
            ("B6", "GTIN", "03-01 00:00:00", unknown_port_fields),
            ("B7", "LOAD", "03-01 00:36:00", unknown_port_fields),
        ),
    ]
    idle_time_df = reports.container_idle_time(spark, tables(tmp_path, moves))
    assert get_schema_ddl(idle_time_df).endswith(
        "idle_periods bigint, avg_idle_days decimal(10,2), max_idle_days decimal(10,2)"
    )
    assert collect_rows(idle_time_df) == [
        ("ALL", True, 3, Decimal("0.51"), Decimal("1.50")),
        ("UNKNOWN", False, 1, Decimal("0.03"), Decimal("0.03")),
        ("XAONE", False, 2, Decimal("0.75"), Decimal("1.50")),
    ]


def test_impossible_sequences_count_scans_and_require_strictly_earlier_matching_event(
    spark, tmp_path
):
    moves = [
        *(
            ("X", "DISC", "03-03"),
            ("X", "GTOT", "03-04"),
            ("X", "DISC", "03-04"),
            ("X", "DISC", "03-06"),
        ),
        *(
            ("Y", "DISC", "03-09"),
            ("Y", "GTOT", "03-10"),
            ("Y", "DISC", "03-11"),
            ("Y", "DISC", "03-11"),
        ),
        *(("Z", "GTOT", "03-12"), ("Z", "GTIN", "03-13"), ("Z", "GTOT", "03-14")),
        *((None, "GTOT", "03-01"), (None, "DISC", "03-02"), (None, "GTIN", "03-03")),
        *(("V", "GTIN", "03-15"), ("W", "GTIN", "03-15", {"container_no": "UNLISTED"})),
    ]
    folder = tables(
        tmp_path,
        moves,
        container_change=make_snapshot(("BOX1", "20DC", "LEASED", "2026-03-05")),
    )
    counts_df = quality.impossible_sequences(spark, folder)
    assert get_schema_ddl(counts_df) == "problem string, events bigint"
    assert dict(collect_rows(counts_df)) == {
        "GTOT before DISC": 3,
        "GTOT before DISC, same version": 2,
        "GTIN before GTOT": 1,
        "GTIN without GTOT": 2,
    }


def test_stock_is_carried_forward_on_days_without_events(spark, five_stays):
    stock_by_day = {
        day: tuple(counts)
        for _, day, *counts in collect_rows(reports.port_daily_stock(spark, five_stays))
    }
    assert len(stock_by_day) == 31 + 28 + 6
    assert [
        stock_by_day[date(2026, *day)]
        for day in ((1, 1), (1, 4), (1, 7), (2, 1), (3, 2))
    ] == [
        (2, 0, 0, 2, 0),
        (0, 0, 0, 2, 0),
        (0, 1, 1, 1, 0),
        (0, 0, 0, 0, 0),
        (0, 1, 1, 2, 0),
    ]
