"""Materialize intermediate results to shared scratch storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from boxclock.sources.folders import (
    materialize,
    materialize_measured,
    materialize_result,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back, immediately cleaning up its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame like `store`, computing SQL aggregate metrics in the same pass."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_measured(df, **metrics)


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a multi-step job like `store`, also cleaning up its intermediate outputs."""
    with _shuffle_cleanup_enabled(spark):
        return materialize_result(job)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. By default, files accumulate until their plans are garbage-collected."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
