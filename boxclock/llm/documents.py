"""Helpers for document tables, which have an integer ``doc_id``, a ``text`` and any other columns.

A document is keyed by its id and a hash of its text. Duplicate rows therefore count as one document,
while rows that share only an id remain distinct. A null id is treated as a regular id and sorts first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the `DOCUMENT_KEY` columns and a non-null ``text``."""
    return docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), text_or_empty().alias("text")
    )


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each input row into the struct ``row`` and left-join ``results``; result columns are null if unmatched.

    ``results`` must have at most one row per `DOCUMENT_KEY`. A shuffle hash join avoids sorting the texts.
    Packing the row prevents name collisions between the caller's columns and an operator's own.
    """
    packed = docs.select(struct("*").alias("row"))
    join_condition = col("row.doc_id").eqNullSafe(col("doc_id")) & (
        xxhash64("row.text") == col("text_hash")
    )
    return packed.join(results.hint("shuffle_hash"), join_condition, "left").drop(
        *DOCUMENT_KEY
    )


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the ``row`` struct from `join_document_results`, adding or replacing the given ``columns``."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` occurs in ``rejected``, using a null-safe anti join."""
    rejected_ids = rejected.select(col("doc_id").alias("rejected_id")).hint(
        "shuffle_hash"
    )
    return docs.join(
        rejected_ids,
        docs["doc_id"].eqNullSafe(rejected_ids["rejected_id"]),
        "left_anti",
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled ids, sampled by id hash.

    Null labels and null ids are ignored, and an id with several labels gets the maximum. The limit
    allows the labels to be broadcast, so the corpus is not shuffled.
    """
    valid_labels = labels.select(
        "doc_id", col(label_column).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once per row. Spark would otherwise recompute it per lambda element."""
    return transform(array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
