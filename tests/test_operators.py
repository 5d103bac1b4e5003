"""Test the generic operators against brute-force results."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from boxclock.operators.levels import compute_daily_running_totals
from boxclock.operators.merge import get_upsert_rows
from boxclock.operators.ordering import (
    MIN_SLICE_ROWS_CONF,
    with_row_number,
    with_next_row,
)
from boxclock.operators.pairs import less_than_join
from boxclock.operators.rows import constant_rows, group_with_total
from tests.support import collect_rows, settings, sorted_rows

SMALL_SLICE_SETTINGS = {
    MIN_SLICE_ROWS_CONF: 20,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one hot key holds half the rows, most with the same time; some times are null."""
    return spark.range(4000).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id % 301)) AS box",
        "CASE WHEN id % 17 = 0 THEN NULL WHEN id % 3 = 0 THEN hash(id) % 50 ELSE 7 END AS moment",
        "string(id) AS name",
    )


@pytest.mark.parametrize("changes", [{}, SMALL_SLICE_SETTINGS])
def test_row_number_and_next_row_are_independent_of_slice_size(spark, skewed, changes):
    groups = [
        list(rows) for _, rows in groupby(collect_rows(skewed), key=lambda row: row[0])
    ]
    with settings(spark, changes):
        numbered_rows = collect_rows(
            with_row_number(skewed, "box", ["moment", "name"], "n")
        )
        rows_with_next = collect_rows(
            with_next_row(skewed, "box", ["moment", "name"]),
            "box",
            "moment",
            "name",
            "next_row.name",
        )
    assert numbered_rows == [
        (*row, n) for rows in groups for n, row in enumerate(rows, start=1)
    ]
    assert rows_with_next == [
        (*row, next_row[2])
        for rows in groups
        for row, next_row in zip(rows, [*rows[1:], (None,) * 3])
    ]


def test_row_number_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, SMALL_SLICE_SETTINGS):
        numbered_df = with_row_number(skewed, "box", ["moment", "name"], "n")
        rows = numbered_df.select("box", "n", spark_partition_id()).collect()
    partition_counts = Counter(
        partition_id for key, _, partition_id in rows if key == "hot"
    )
    assert max(partition_counts.values()) < 0.4 * partition_counts.total()


@pytest.mark.parametrize("tile_rows", [3, 2000])
def test_less_than_join_returns_each_pair_once(spark, tile_rows):
    rng = random.Random(1)
    left_rows, right_rows = (
        [(rng.choice("ab"), rng.choice((0, 63, rng.randrange(64)))) for _ in range(50)]
        for _ in "lu"
    )
    joined_df = less_than_join(
        constant_rows(spark, {"key": "string", "low": "bigint"}, left_rows),
        constant_rows(spark, {"key": "string", "high": "bigint"}, right_rows),
        ["key"],
        "low",
        "high",
        bits="6",
        tile_rows=tile_rows,
    )
    assert collect_rows(joined_df) == sorted(
        (a, low, high)
        for a, low in left_rows
        for b, high in right_rows
        if a == b and low < high
    )


def test_upsert_includes_only_new_and_changed_rows(spark):
    existing_rows = [("same", None, 1, 0), ("ends", None, 2, 3), ("absent", 1, 3, 0)]
    upsert_df = get_upsert_rows(
        constant_rows(
            spark,
            {"key": "string", "value": "int", "sk": "int", "updates": "int"},
            existing_rows,
        ),
        constant_rows(
            spark,
            {"key": "string", "value": "int"},
            [("same", None), ("ends", 9), ("new", None)],
        ),
        ["key"],
        ["value"],
        kept=["sk"],
    )
    assert collect_rows(upsert_df) == [("ends", 9, 2, 4), ("new", None, None, 0)]


def test_running_totals_forward_fill_days_without_changes(spark):
    start_date = date(2026, 2, 27)
    deltas_df = constant_rows(
        spark,
        {"key": "string", "day": "date", "step": "int"},
        [("a", start_date, 2), ("a", "2026-03-02", -1)],
    )
    totals_df = compute_daily_running_totals(
        deltas_df, ["key"], "day", {"level": "step"}, through=expr("DATE '2026-03-03'")
    )
    assert collect_rows(totals_df, "day", "level") == [
        (start_date + timedelta(days=n), total)
        for n, total in enumerate([2, 2, 2, 1, 1])
    ]


@pytest.mark.parametrize(
    "keys, expected",
    [
        ([], [("ALL", True, 0)]),
        (["ALL", "b"], [("ALL", False, 1), ("ALL", True, 2), ("b", False, 1)]),
    ],
)
def test_group_with_total_returns_exactly_one_total_row(spark, keys, expected):
    df = constant_rows(
        spark, {"key": "string", "value": "int"}, [(key, 1) for key in keys]
    )
    assert collect_rows(
        group_with_total(df, "key", "ALL", count("value"))
    ) == sorted_rows(expected)
