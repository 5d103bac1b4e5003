"""Helpers to build small raw tables and to compare results."""

import csv
import math
import re
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from boxclock.schema import RAW_EVENTS, REFERENCE_TABLES, RUN_LOG

ARRIVAL_TIME = datetime(2026, 6, 30, 1)

_TABLES = {"events": RAW_EVENTS, "run_log": RUN_LOG} | {
    name: table.raw for name, table in REFERENCE_TABLES.items()
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_event(
    raw_id, event_id, event_type="DISC", event_ts="2026-03-01 10:00:00", **overrides
):
    """Build a raw event tuple in column order, with defaults that are valid for `small_fleet`."""
    row = {
        "raw_id": raw_id,
        "event_id": event_id,
        "container_no": "BOX1",
        "event_type": event_type,
        "event_ts": event_ts,
        "port_code": "XAONE",
        "booking_ref": "B1",
        "voyage_no": "V1",
        "source_file": "events_2026-06-29.csv",
        "loaded_at": ARRIVAL_TIME,
    }
    return tuple((row | overrides).values())


def make_snapshot(*rows, at=ARRIVAL_TIME):
    """Append lineage columns (source file and load time) to reference rows."""
    return [(*row, "snapshot.csv", at) for row in rows]


def small_fleet():
    """Return minimal reference tables, with a tariff for 20DC containers only."""
    return {
        "port": make_snapshot(("XAONE", "Port One", "XA")),
        "customer": make_snapshot(("C1", "Customer One", "Toys")),
        "vessel": make_snapshot(("S1", "Ship One", "0123456")),
        "container": make_snapshot(
            ("BOX1", "20DC", "OWN", "2025-01-01"),
            ("TANK1", "20TK", "OWN", "2025-01-01"),
        ),
        "container_change": [],
        "voyage": make_snapshot(
            ("V1", "S1", "XAONE", "XAONE", "2026-02-01 00:00:00", "2026-03-01 00:00:00")
        ),
        "shipment": make_snapshot(("B1", "C1", "BOX1", "V1", "XAONE", "XAONE")),
        "tariff_tier": make_snapshot(
            ("DEMURRAGE", "20DC", "1", "5", "0"),
            ("DEMURRAGE", "20DC", "6", "10", "40"),
            ("DEMURRAGE", "20DC", "11", None, "80"),
            ("DETENTION", "20DC", "1", "7", "0"),
            ("DETENTION", "20DC", "8", "12", "25.50"),
            ("DETENTION", "20DC", "13", None, "55"),
        ),
    }


def write_rows(path, table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(table.columns, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder, **rows):
    """Write all raw tables to `folder` as Parquet. Omitted tables are written empty."""
    for name, table in _TABLES.items():
        write_rows(
            Path(folder) / f"{table.name.replace('.', '_')}.parquet",
            table,
            rows.get(name, []),
        )
    return str(folder)


def write_csv(path, columns, rows, line_terminator="\r\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(
            [list(columns), *rows]
        )


def write_reference_files(folder, tables):
    for name, table in REFERENCE_TABLES.items():
        write_csv(
            folder / table.file_name, table.columns, [row[:-2] for row in tables[name]]
        )
    return str(folder)


def run_sql(folder, sql):
    """Run a DuckDB query on the raw tables in `folder` and return the result's schema and rows."""
    with duckdb.connect() as connection:
        for table in _TABLES.values():
            name = table.name.replace(".", "_")
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return dict(zip(result.columns, map(str, result.types))), result.fetchall()


def normalize_type(dtype):
    """Map a Spark or DuckDB type to its Spark name. Ignore decimal precision, as the engines widen sums differently."""
    dtype = re.sub(r"decimal\(\d+", "decimal(*", dtype.lower())
    return {
        "varchar": "string",
        "integer": "int",
        "hugeint": "bigint",
        "timestamp": "timestamp_ntz",
    }.get(dtype, dtype)


def sorted_rows(rows):
    def sort_key(row):
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(df, *columns):
    return sorted_rows(df.select(*columns or "*").collect())


def assert_matches_sql(df, folder, sql, allow_empty=False):
    """Assert that `df` matches the DuckDB result's schema and rows, ignoring row order and float rounding errors."""
    schema, rows = run_sql(folder, sql)
    assert [(name, normalize_type(dtype)) for name, dtype in df.dtypes] == [
        (name, normalize_type(dtype)) for name, dtype in schema.items()
    ]
    assert rows or allow_empty
    actual = collect_rows(df)
    expected = sorted_rows(rows)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        normalized_row = (
            (
                b
                if isinstance(a, float)
                and b is not None
                and math.isclose(a, b, abs_tol=1e-12)
                else a
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert tuple(normalized_row) == expected_row


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
