"""Compute the rows to write for upserts and SCD Type 2 merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lag, lead, row_number, struct

from boxclock.operators.rows import union_by_name


def get_upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return the source rows that are new or differ from the target row in any of ``compare_cols``.

    Both sides must have one row per key. ``updates`` counts how often a row was overwritten, so it is 0
    for a new key. ``kept`` columns retain the target row's values and are null for a new key.
    """
    values_expr = f"struct({', '.join(compare_cols)})"
    existing_df = target_df.selectExpr(
        *key, *kept, "updates", f"{values_expr} AS stored_values"
    )
    return (
        source_df.join(existing_df, list(key), "left")
        .filter(f"NOT stored_values <=> {values_expr}")
        .withColumn("updates", expr("coalesce(updates + 1, 0)"))
        .drop("stored_values")
    )


def apply_scd2_changes(
    current_df: DataFrame, changes_df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return each key's current version plus the new SCD Type 2 versions created by ``changes_df``.

    ``current_df`` has one row per key, with ``valid_from`` and ``version_no``. ``changes_df`` has at most
    one row per key and ``valid_from``, so the number of dates bounds the window size. A change creates a
    version if it is dated after the current version and differs from the preceding row. A no-op change
    equals the version in effect, so comparing adjacent rows is sufficient, and any number of
    pending changes needs only one shuffle.
    """
    version_window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = struct(*tracked_cols)
    current_valid_from = F.max(expr("IF(version_no IS NULL, NULL, valid_from)")).over(
        Window.partitionBy(key)
    )
    return (
        union_by_name(current_df, changes_df)
        .withColumn("current_from", current_valid_from)
        .filter("version_no IS NOT NULL OR valid_from > current_from")
        .withColumn(
            "is_repeat",
            tracked_values.eqNullSafe(lag(tracked_values).over(version_window)),
        )
        .filter("NOT is_repeat")
        .withColumns(
            {
                "version_no": F.max("version_no").over(version_window)
                + row_number().over(version_window)
                - 1,
                "valid_to": lead("valid_from").over(version_window),
            }
        )
        .withColumn("is_current", isnull("valid_to"))
        .drop("current_from", "is_repeat")
    )
