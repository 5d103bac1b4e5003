import random
from datetime import date
from decimal import Decimal

from boxclock.layers.catalog import Layers
from boxclock.layers.charges import price_bands, with_tariff_price
from boxclock.operators.rows import constant_rows
from boxclock.plans.facts import load_charges
from boxclock.schema import CHARGE_FACT, REFERENCE_TABLES
from boxclock.sources.raw import RawFolder
from tests.support import (
    make_event,
    collect_rows,
    small_fleet,
    make_snapshot,
    write_tables,
)


def test_charges_match_manual_calculation(spark, warehouse, tmp_path):
    moves = [
        ("BOX1", "LATE", "DISC", "2026-03-01 23:59:59"),
        ("BOX1", "LATE", "GTOT", "2026-03-12 00:00:00"),
        ("BOX1", "LATE", "GTIN", "2026-03-25 12:00:00"),
        ("BOX1", "PROMPT", "DISC", "2026-04-01 00:00:00"),
        ("BOX1", "PROMPT", "GTOT", "2026-04-01 00:00:00"),
        ("BOX1", "PROMPT", "GTIN", "2026-04-07 08:00:00"),
        ("BOX1", "BROKEN", "DISC", "2026-05-10 10:00:00"),
        ("BOX1", "BROKEN", "GTOT", "2026-05-09 10:00:00"),
        ("BOX1", "WAITING", "DISC", "2026-06-20 10:00:00"),
        ("TANK1", "NO TARIFF", "DISC", "2026-03-01 10:00:00"),
        ("UNLISTED", "SETS THE DATE", "LOAD", "2026-06-29 10:00:00"),
    ]
    events = [
        make_event(
            n,
            f"E{n}",
            event_type,
            event_ts,
            container_no=container_no,
            booking_ref=booking_ref,
        )
        for n, (container_no, booking_ref, event_type, event_ts) in enumerate(moves)
    ]
    tables = small_fleet() | {
        "container_change": make_snapshot(("BOX1", "20DC", "LEASED", "2026-04-01"))
    }
    layers = Layers(RawFolder(spark, write_tables(tmp_path, events=events, **tables)))

    metrics = load_charges(warehouse, layers)
    columns = (
        "cycle_no",
        "charge_type",
        "booking_ref",
        "owner_type",
        "charge_days",
        "is_open",
        "charge_usd",
    )
    assert collect_rows(warehouse.read(CHARGE_FACT), *columns) == [
        (1, "DEMURRAGE", "LATE", "OWN", 12, False, 5 * 40 + 2 * 80),
        (1, "DETENTION", "LATE", "OWN", 14, False, 5 * Decimal("25.50") + 2 * 55),
        (2, "DEMURRAGE", "PROMPT", "LEASED", 1, False, 0),
        (2, "DETENTION", "PROMPT", "LEASED", 7, False, 0),
        (3, "DEMURRAGE", "WAITING", "LEASED", 10, True, 5 * 40),
    ]
    assert (metrics.rows_read, metrics.rows_inserted, metrics.rows_rejected) == (
        5,
        5,
        1,
    )

    load_charges(warehouse, layers, as_of=date(2026, 6, 1))
    assert collect_rows(
        warehouse.read(CHARGE_FACT).filter("is_open"), "charge_days", "charge_usd"
    ) == [(-18, 0)]


def test_band_pricing_matches_sum_of_daily_tier_rates(spark):
    rng = random.Random(5)
    tariffs = {
        f"TYPE{i}": [
            (
                first_day,
                rng.choice((None, rng.randrange(15))),
                Decimal(rng.randrange(9999)) / 100,
            )
            for first_day in rng.sample(range(12), rng.randint(1, 5))
        ]
        for i in range(20)
    }
    tiers = [
        ("DEMURRAGE", name, *tier)
        for name, tariff in tariffs.items()
        for tier in tariff
    ]
    charge_periods_df = constant_rows(
        spark, {"container_type": "string"}, zip(tariffs)
    ).selectExpr(
        "*", "'DEMURRAGE' AS charge_type", "explode(sequence(-2, 18)) AS charge_days"
    )
    priced_df = with_tariff_price(
        charge_periods_df,
        price_bands(
            constant_rows(spark, REFERENCE_TABLES["tariff_tier"].columns, tiers)
        ),
    )

    def sum_daily_rates(tariff, days):
        return sum(
            rate
            for day in range(1, days + 1)
            for first_day, last_day, rate in tariff
            if first_day <= day and (last_day is None or day <= last_day)
        )

    expected = sorted(
        (name, days, sum_daily_rates(tariff, days))
        for name, tariff in tariffs.items()
        for days in range(-2, 19)
    )
    assert (
        collect_rows(priced_df, "container_type", "charge_days", "charge_usd")
        == expected
    )
