"""Skew-tolerant ``row_number`` and ``lead`` for keys with too many rows for one task.

A plain window sends all rows of a key to one task. Here, a single sample selects boundary rows
within each oversized key, and the window runs over the slices between them. Boundaries use the
full sort order, so rows that share a timestamp can be split too.
Sampling only affects load balancing: any boundaries give the same result.

The input is scanned more than once, so it should be a materialized table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, row_number, struct, xxhash64

from boxclock.session import shuffle_partitions
from boxclock.sources.folders import materialize_measured

# Session config: keys with fewer rows than this are never split into slices.
MIN_SLICE_ROWS_CONF = "spark.boxclock.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 25_000
_MAX_SLICES = 1 << 16
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


def with_row_number(
    df: DataFrame, key: str, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the 1-based row number within each key, by ``order_cols`` ascending with nulls first."""
    boundaries_df, metrics = materialize_measured(
        _sample_slice_boundaries(df, key, order_cols), large_keys="count(*)"
    )
    if not metrics["large_keys"]:
        return df.withColumn(
            output_col,
            row_number()
            .over(Window.partitionBy(key).orderBy(*order_cols))
            .cast("bigint"),
        )
    sliced_df = _assign_slices(df, key, order_cols, boundaries_df)
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy("slice_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only keys with boundaries have a slice number, so there are at most two offsets per boundary.
    offsets_df = (
        sliced_df.filter("is_cut")
        .groupBy(key, "slice_no")
        .count()
        .select(
            key, "slice_no", F.sum("count").over(preceding_slices).alias("rows_before")
        )
    )
    return (
        sliced_df.withColumn(
            output_col,
            row_number().over(Window.partitionBy(key, "slice_no").orderBy(*order_cols)),
        )
        .join(broadcast(offsets_df), [key, "slice_no"], "left")
        .selectExpr(
            *df.columns, f"{output_col} + coalesce(rows_before, 0) AS {output_col}"
        )
    )


def with_next_row(
    df: DataFrame, key: str, order_cols: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Add ``next_row``: a struct of the ``order_cols`` and ``carried`` columns of the key's next row.

    Its fields are null for the last row of a key. The struct is built after the window to avoid
    shuffling it alongside its source columns.
    """
    columns = [*order_cols, *carried]
    sliced_df = _assign_slices(
        df, key, columns, _sample_slice_boundaries(df, key, columns)
    )
    slice_window = Window.partitionBy(key, "slice_no").orderBy(*columns)
    # A boundary is the first row of its slice, so it is the lead value for the last row of the previous slice.
    lead_cols = (
        expr(f"lead({name}, 1, next_cut.{name})").over(slice_window).alias(name)
        for name in columns
    )
    return sliced_df.select(*df.columns, struct(*lead_cols).alias("next_row"))


def _max_slice_boundaries(df: DataFrame) -> int:
    return (
        min(shuffle_partitions(df.sparkSession) * _SLICES_PER_PARTITION, _MAX_SLICES)
        - 1
    )


def _assign_slices(
    df: DataFrame, key: str, order_cols: Sequence[str], boundaries_df: DataFrame
) -> DataFrame:
    """Add ``is_cut``, ``slice_no`` (the number of the key's boundaries at or before the row) and ``next_cut``."""
    sliced_df = df.join(broadcast(boundaries_df), key, "left").withColumn(
        "slice_no", expr("IF(cuts IS NULL, NULL, 0)")
    )
    # Unroll the binary search into one projection per step to keep it within whole-stage codegen.
    for step in (
        1 << bit for bit in reversed(range(_max_slice_boundaries(df).bit_length()))
    ):
        boundary_reached = (
            f"get(cuts, slice_no + {step - 1}) <= struct({', '.join(order_cols)})"
        )
        sliced_df = sliced_df.withColumn(
            "slice_no", expr(f"slice_no + IF({boundary_reached}, {step}, 0)")
        )
    return sliced_df.selectExpr(
        "* EXCEPT (cuts)",
        "cuts IS NOT NULL AS is_cut",
        "get(cuts, slice_no) AS next_cut",
    )


def _sample_slice_boundaries(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Return the sorted boundary rows of each key larger than a slice, at most `_max_slice_boundaries` in total.

    The sample size is capped, so slices grow with the input once the cap is reached.
    """
    min_slice_rows = int(
        df.sparkSession.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    sample_df = (
        df.select(
            key,
            struct(*order_cols).alias("cut"),
            xxhash64(key, *order_cols).alias("draw"),
        )
        .filter(f"draw % {max(1, min_slice_rows // _SAMPLES_PER_SLICE)} = 0")
        .orderBy("draw", key, "cut")
        .limit(_max_slice_boundaries(df) * _SAMPLES_PER_SLICE)
    )
    return (
        sample_df.withColumn(
            "position", row_number().over(Window.partitionBy(key).orderBy("cut"))
        )
        .filter(f"position % {_SAMPLES_PER_SLICE} = 0")
        .groupBy(key)
        .agg(expr("sort_array(collect_list(cut)) AS cuts"))
    )
