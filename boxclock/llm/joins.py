"""Counts and joins on skewed hash keys, where a single key may account for a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from boxclock.llm.steps import store

_MIN_HOT_ROWS = 100
_MAX_HOT_KEYS = 10_000


def join_with_key_counts(
    df: DataFrame, key_counts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Inner-join ``df`` to ``key_counts``, which has one row per key with that key's row count in ``n_rows``.

    The first key column must be a non-null long. A bounded number of the hottest keys are broadcast,
    and their rows are partitioned by a hash of all columns, so no task receives every row of a hot key.
    """
    first_key, *other_keys = key_columns
    packed = key_counts.select(
        *key_columns,
        struct(*(name for name in key_counts.columns if name not in key_columns)).alias(
            "entry"
        ),
    )
    row_count = col("entry.n_rows")
    hot_keys = (
        packed.filter(row_count >= _MIN_HOT_ROWS)
        .orderBy(row_count.desc(), *key_columns)
        .limit(_MAX_HOT_KEYS)
    )
    routed = df.join(
        broadcast(hot_keys.withColumnRenamed("entry", "hot_entry")),
        list(key_columns),
        "left",
    ).withColumn(
        "route",
        when(isnull("hot_entry"), bitwise_not(first_key)).otherwise(
            xxhash64(*df.columns)
        ),
    )
    build_side = packed.select(
        bitwise_not(first_key).alias("route"), *other_keys, "entry"
    ).hint("shuffle_hash")
    joined = routed.join(build_side, ["route", *other_keys], "left").withColumn(
        "entry", coalesce("hot_entry", "entry")
    )
    return joined.filter(isnotnull("entry")).select(*df.columns, "entry.*")


def filter_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the rows whose key occurs more than once, with ``n_rows`` and any additional per-key aggregates."""
    key_counts = (
        df.groupBy(*key_columns)
        .agg(count("*").alias("n_rows"), *aggregates)
        .filter("n_rows > 1")
    )
    return join_with_key_counts(df, store(key_counts), key_columns)


def adaptive_skew_join(
    df: DataFrame, lookup_df: DataFrame, key_columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions. The first key column must be a long.

    AQE does so only if both sides come directly from a shuffle and nothing downstream relies on the join's
    partitioning. Joining on the bitwise NOT of the key ensures both, even next to aggregates on that key.
    """
    first_key, *other_keys = key_columns
    inverted_key = bitwise_not(first_key)
    build_side = (
        lookup_df.withColumn("route", inverted_key).drop(first_key).hint("shuffle_hash")
    )
    return (
        df.withColumn("route", inverted_key)
        .join(build_side, ["route", *other_keys], how)
        .drop("route")
    )
