"""An inequality join whose cost scales with the number of output pairs rather than the group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from boxclock.operators.lookups import lookup_counted
from boxclock.operators.rows import union_by_name
from boxclock.session import shuffle_partitions


def less_than_join(
    lower_df: DataFrame,
    upper_df: DataFrame,
    key: Sequence[str],
    lower_value: str,
    upper_value: str,
    bits: str,
    tile_rows: int = 2000,
) -> DataFrame:
    """Join rows on ``key`` where ``lower_value < upper_value``; both values must be non-negative integers.

    ``bits`` is a SQL expression for a bit width that fits all values of the row's key.

    One number is less than another if and only if it has the 0 at the highest bit where they differ.
    Each lower row is therefore bucketed by its 0 bits and each upper row by its 1 bits, together with
    the higher bits. An equi-join on these buckets yields each matching pair exactly once and no others.
    Large buckets are split into tiles of about ``tile_rows`` by ``tile_rows``, distributed across tasks.
    """

    def bucket_by_bit(df: DataFrame, value_expr: str, bit_value: int) -> DataFrame:
        return (
            df.withColumn("bit", expr(f"explode(sequence(0, {bits} - 1))"))
            .filter(f"getbit({value_expr}, bit) = {bit_value}")
            .withColumn("bits_above", expr(f"shiftright({value_expr}, bit + 1)"))
        )

    bucket_cols = [*key, "bit", "bits_above"]
    sides = {
        "lower": bucket_by_bit(lower_df, lower_value, 0),
        "upper": bucket_by_bit(upper_df, upper_value, 1),
    }
    large_buckets_df = (
        union_by_name(
            *(
                df.select(*bucket_cols, lit(side).alias("side"))
                for side, df in sides.items()
            )
        )
        .groupBy(*bucket_cols)
        .agg(
            expr("count(*) AS cell_rows"),
            *(
                expr(f"count_if(side = '{side}') DIV {tile_rows} + 1 AS {side}_strips")
                for side in sides
            ),
        )
        .filter(f"cell_rows > {tile_rows}")
    )

    def partition_by_tile(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        row_hash = f"hash({', '.join(df.columns)})"
        tiled_df = lookup_counted(
            df, large_buckets_df, bucket_cols, "cell_rows", spread_by=row_hash
        ).selectExpr(
            *df.columns,
            f"pmod({row_hash}, coalesce({side}_strips, 1)) AS {side}_strip",
            f"explode(sequence(0, coalesce({other_side}_strips, 1) - 1)) AS {other_side}_strip",
        )
        # Use a fixed partition count, since AQE would coalesce tiles based on their tiny input size.
        return tiled_df.repartition(shuffle_partitions(df.sparkSession), *tile_cols)

    tile_cols = [*bucket_cols, "lower_strip", "upper_strip"]
    return (
        partition_by_tile("lower", "upper")
        .join(partition_by_tile("upper", "lower"), tile_cols)
        .drop(*tile_cols[len(key) :])
    )
