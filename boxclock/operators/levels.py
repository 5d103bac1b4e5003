"""Compute daily running totals, such as stock or accruals, from sparse daily changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, expr, lead


def compute_daily_running_totals(
    changes: DataFrame,
    keys: Sequence[str],
    date_col: str,
    deltas: Mapping[str, str],
    through: Column | None = None,
) -> DataFrame:
    """Return one row per key and day, from the key's first change to ``through`` (by default its last change).

    ``changes`` must be unique by key and day. ``deltas`` maps each running total's name to the SQL expression
    for its per-row change. ``is_change_day`` flags the days present in ``changes``. Each window partition
    holds at most one row per calendar day, regardless of how many intervals overlap or how long they are.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    last_day = coalesce(
        date_sub(lead(date_col).over(window), 1),
        col(date_col) if through is None else through,
    )
    running_totals = {
        name: F.sum(expr(delta)).over(window) for name, delta in deltas.items()
    }
    return (
        changes.withColumns({**running_totals, "last_day": last_day})
        .withColumn(
            "days_later", expr(f"explode(sequence(0, datediff(last_day, {date_col})))")
        )
        .withColumns(
            {
                date_col: expr(f"date_add({date_col}, days_later)"),
                "is_change_day": expr("days_later = 0"),
            }
        )
        .drop("last_day", "days_later")
    )
