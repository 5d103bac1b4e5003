"""Small raw tables in which everything that can go wrong does. All text, garbled or not, is made up for the tests."""

import random
from datetime import datetime, timedelta

from tests.support import make_snapshot

_SNAPSHOT_TIMES = (
    datetime(2026, 2, 1, 1),
    datetime(2026, 3, 8, 2, 30, 0, 5),
    datetime(2026, 6, 30, 1),
)
_FILE_DAYS = (
    "2025-12-31",
    "2026-02-27",
    "2026-03-15",
    "2026-03-31",
    "2026-04-20",
    "2026-05-31",
    "2026-06-20",
)
_FILES = (
    *(f"events_{day}.csv" for day in _FILE_DAYS),
    "events_2026-02-30.csv",
    "Events_2026-06-21.csv",
    "a/b: c",
)

_HOT_CONTAINER = "XXXU0000002"
_CONTAINERS = (
    _HOT_CONTAINER,
    "CSQU3054383",
    "CSQU3054384",
    "CSQU 305438-3",
    "QAAU6669280",
    "QLOU1255891",
    "SHORT1",
    "ÉBOX",
)
_TYPES = ("20DC", "20DC", "40HC", "40RF", "45HC", "20TK")
_PORTS = ("AAAAA", "XBBBB", "ALL", "ZZZZZ", "unknown")
_CUSTOMERS = ("C1", "C1", "C1", "C2", "C3", "Z9", "UNKNOWN")
_NAMES = ("Acme", "acme", "Unknown", 'Ünï, "Ltd"', "😀", "\uffee")
_JUNK_VALUES = (
    None,
    "",
    "  ",
    "\t",
    "\u00a0",
    'say "hi", twice',
    "two\r\nlines",
    "line\nfeed",
    "back\\slash\\",
    '"',
)
_INVALID_TIMESTAMPS = (
    "2026-02-30 10:00:00",
    "2026-03-01 24:00:00",
    "2026-03-01 10:00:60",
    "2026-3-1 10:00:00",
    "2026-03-01T10:00:00",
    "2026-03-01 10:00:00\n",
    "0000-01-01 00:00:00",
    "２０２６-03-01 10:00:00",
)
_EDGE_CASE_TIMESTAMPS = (
    "0001-01-02 03:04:05",
    "1582-10-10 00:00:00",
    "1900-01-01 00:00:00",
    "2026-03-08 02:30:00",
)

_TIERS = (
    ("DEMURRAGE", "20DC", "1", "5", "0"),
    ("DEMURRAGE", "20DC", "6", "10", "40.5"),
    ("DEMURRAGE", "20DC", "11", "never", "80.25"),
    ("DETENTION", "20DC", "0", "7", "0.00"),
    ("DETENTION", "20DC", "8", None, "30"),
    ("DEMURRAGE", "40HC", "3", "8", "10"),
    ("DEMURRAGE", "40HC", "6", "999999999", "7.01"),
    ("DEMURRAGE", "40HC", "9", "4", "1000"),
    ("DETENTION", "40HC", "0", "0", "5"),
    ("DETENTION", "40RF", "10", "12", "100"),
    ("DETENTION", "40RF", "18", "", "200"),
    ("DEMURRAGE", "45HC", "1", None, "0"),
    ("DEMURRAGE", "20TK", "1", None, "1.234"),
)


def make_edge_case_tables(seed, n_bookings=260):
    """Generate rows for `write_tables` with hot keys, ties, conflicting rows, overlapping tiers and unordered ids."""
    rng = random.Random(seed)
    pick = rng.choice

    def corrupt_row(row, junk_rate):
        def corrupt_value(text):
            if rng.random() < junk_rate:
                return pick(_JUNK_VALUES)
            return f" {text.lower()} " if text and rng.random() < 0.05 else text

        return tuple(map(corrupt_value, row))

    def make_snapshots(make_rows, junk_rate=0.03):
        return [
            row
            for ts in _SNAPSHOT_TIMES
            for row in make_snapshot(
                *(corrupt_row(row, junk_rate) for row in make_rows()), at=ts
            )
        ]

    def random_day():
        return datetime(2026, 1, 1) + timedelta(days=rng.randrange(130))

    def make_container_row(container, effective_date):
        return (
            container,
            "20DC" if container == _HOT_CONTAINER else pick(_TYPES),
            pick(("OWN", "LEASED")),
            effective_date,
        )

    shipments = [
        (f"B{i}", pick((_HOT_CONTAINER, pick(_CONTAINERS)))) for i in range(n_bookings)
    ]
    records = []
    for booking, container in shipments + [
        (pick(("B1", None)), _HOT_CONTAINER) for _ in range(16)
    ]:
        event_time, port = random_day(), pick(_PORTS)
        for event_type in ("LOAD", "DISC", "GTOT", "GTIN"):
            event_time += timedelta(
                days=pick((-1, 0, 7, 7, 9, 11, 11, 11, 19, 19)),
                seconds=pick((0, 0, 59, 3601)),
            )
            for _ in range(pick((0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2))):
                raw_time = (
                    pick(_INVALID_TIMESTAMPS + _EDGE_CASE_TIMESTAMPS)
                    if rng.random() < 0.04
                    else str(event_time)
                )
                event_id = (
                    f"E{rng.randrange(40) if rng.random() < 0.05 else len(records)}"
                )
                records.append(
                    (
                        event_id,
                        container,
                        event_type,
                        raw_time,
                        pick((port, port, pick(_PORTS))),
                        booking,
                        pick(("V1", "V2", "V3")),
                    )
                )
    records += rng.choices(records, k=80) + [records[0]] * 60
    events = []
    for raw_id, record in zip(rng.sample(range(-2000, 9000), len(records)), records):
        file_index = rng.randrange(len(_FILES))
        arrival_time = datetime.fromisoformat(
            _FILE_DAYS[file_index % len(_FILE_DAYS)]
        ) + timedelta(days=2, microseconds=pick((0, 1)))
        events.append(
            (raw_id, *corrupt_row(record, 0.01), _FILES[file_index], arrival_time)
        )

    steps = (
        "raw.load_reference_file:port",
        "raw.load_reference_file",
        "rawXload_reference_file:x",
        "dq.run_checks",
    )
    run_log = []
    for run_id in range(40):
        start = random_day() + timedelta(microseconds=rng.randrange(10**6))
        end = pick((None, start + timedelta(seconds=rng.uniform(-2, 9))))
        run_log.append(
            (
                run_id,
                pick(steps),
                start,
                end,
                pick((None, 5)),
                None,
                1,
                pick(("success", "failed", "running")),
                None,
            )
        )

    return {
        "events": events,
        "run_log": run_log,
        "port": make_snapshots(
            lambda: [(pick(_PORTS), pick(_NAMES), pick(("XA", "XB"))) for _ in range(5)]
        ),
        "customer": make_snapshots(
            lambda: [
                (pick(_CUSTOMERS), pick(_NAMES), pick(("Toys", "Unknown")))
                for _ in range(5)
            ]
        ),
        "vessel": make_snapshots(
            lambda: [(pick(("S1", "S2")), pick(_NAMES), "0123456") for _ in range(2)]
        ),
        "container": make_snapshots(
            lambda: [
                make_container_row(
                    container, pick(("2025-06-01", "2026-01-20", "2026-02-30"))
                )
                for container in _CONTAINERS
            ]
        ),
        "container_change": make_snapshots(
            lambda: [
                make_container_row(
                    pick((*_CONTAINERS, "STRAY")), str(random_day().date())
                )
                for _ in range(20)
            ]
        ),
        "voyage": make_snapshots(
            lambda: [
                (
                    voyage,
                    pick(("S1", "S9")),
                    "AAAAA",
                    "XBBBB",
                    str(random_day()),
                    str(random_day()),
                )
                for voyage in ("V1", "V2", "V4")
            ]
        ),
        "shipment": make_snapshots(
            lambda: [
                (
                    booking,
                    pick(_CUSTOMERS),
                    container,
                    pick(("V1", "V2", "V3")),
                    pick(_PORTS[:2]),
                    pick(_PORTS),
                )
                for booking, container in rng.choices(shipments, k=n_bookings)
            ]
        ),
        "tariff_tier": make_snapshots(
            lambda: [
                *rng.sample(_TIERS, 11),
                ("DETENTION", "45HC", "2", pick((None, "9")), pick(("3", "3.0", "4"))),
            ],
            junk_rate=0,
        ),
    }
