"""DataFrame helpers for literal rows, unions, deduplication, totals, ranking and consecutive runs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def constant_rows(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a small DataFrame from SQL literals. Unlike ``createDataFrame``, this starts no Python workers."""

    def to_sql_literal(value: object, sql_type: str) -> str:
        literal = (
            "NULL"
            if value is None
            else "'{}'".format(str(value).replace("\\", "\\\\").replace("'", "\\'"))
        )
        return f"CAST({literal} AS {sql_type})"

    rows = list(rows)
    row_literals = (
        ", ".join(map(to_sql_literal, row, schema.values()))
        for row in rows or [[None] * len(schema)]
    )
    values_sql = ", ".join(f"({row})" for row in row_literals)
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS constants({', '.join(schema)}) LIMIT {len(rows)}"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned_df = union_by_name(*summaries)
    return unioned_df.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in unioned_df.columns)
    )


def first_per_key(
    df: DataFrame, key: Column | str, order_col: Column | str
) -> DataFrame:
    """Return the first row per key. Each map task emits only its first row per key, so hot keys cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_col))
    return df.withColumn("position", row_number).filter("position = 1").drop("position")


def group_with_total(
    df: DataFrame, key: str, total_label: str, *measures: Column
) -> DataFrame:
    """Aggregate by ``key`` and, in the same pass, add a grand total row flagged with ``is_total``.

    Unlike ``rollup``, this returns the total row even for empty input. A seed row of nulls
    guarantees that, so ``measures`` must ignore nulls.
    """
    exploded_df = df.withColumn("is_total", expr("explode(array(false, true))"))
    seed_df = constant_rows(df.sparkSession, {"is_total": "boolean"}, [(True,)])
    label = when(col("is_total"), total_label).otherwise(col(key))
    return (
        union_by_name(exploded_df, seed_df)
        .groupBy(label.alias(key), "is_total")
        .agg(*measures)
    )


def with_row_number(df: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Add a 1-based ``list_position`` to a small DataFrame, such as a top ten or one row per port."""
    return df.withColumn(
        "list_position", F.row_number().over(Window.orderBy(*order_cols))
    )


def with_run_id(df: DataFrame, key: str, index: Column) -> DataFrame:
    """Add ``run_id``, identifying runs of consecutive indexes (gaps and islands). Indexes must be unique per key."""
    return df.withColumn(
        "run_id", index - F.row_number().over(Window.partitionBy(key).orderBy(index))
    )
