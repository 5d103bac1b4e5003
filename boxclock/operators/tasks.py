"""Bound the task size of a load regardless of its input size.

Spark sizes tasks by compressed bytes, and a stored event takes fewer than twenty. A default-sized split therefore
holds millions of rows, all of which a task keeps in memory when sorting or grouping by a high-cardinality key.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from boxclock.operators.lookups import input_bytes
from boxclock.session import shuffle_partitions

# Session config: approximate maximum number of bytes a load task reads from files or from a shuffle.
TASK_BYTES = "spark.boxclock.taskBytes"

_DEFAULT_TASK_BYTES = 16 << 20
_SHUFFLE_EXPANSION_FACTOR = 4
# The size Spark reports for a relation without statistics.
_UNKNOWN_BYTES = (1 << 63) - 1

_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_lock = threading.Lock()
_active_contexts: Counter[object] = Counter()
_original_settings: dict[object, dict[str, str | None]] = {}


@contextmanager
def bounded_tasks(spark: SparkSession, *inputs: DataFrame) -> Iterator[None]:
    """Cap task size within the context, so that larger ``inputs`` produce more tasks rather than larger ones.

    Tasks never exceed the session's configured size. The cap also applies to the session's other jobs
    until the last active context in any thread exits and the original settings are restored.
    """
    task_bytes = int(spark.conf.get(TASK_BYTES, str(_DEFAULT_TASK_BYTES)))
    total_bytes = sum(map(input_bytes, inputs))
    if not task_bytes < total_bytes < _UNKNOWN_BYTES:
        yield
        return
    session = spark._jsparkSession
    with _lock:
        _original_settings.setdefault(
            session,
            {
                name: spark.conf.get(name, None)
                for name in (*_PARTITION_SIZE_CONFS, _INITIAL_PARTITIONS_CONF)
            },
        )
        _active_contexts[session] += 1
    try:
        with _lock:
            _limit_task_size(
                spark, task_bytes, total_bytes * _SHUFFLE_EXPANSION_FACTOR // task_bytes
            )
        yield
    finally:
        with _lock:
            _active_contexts[session] -= 1
            if not _active_contexts[session]:
                del _active_contexts[session]
                _restore_settings(spark, _original_settings.pop(session))


def _limit_task_size(spark: SparkSession, task_bytes: int, min_partitions: int) -> None:
    """Cap partition sizes and ensure shuffles start with enough partitions, since AQE only coalesces them."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    for name in _PARTITION_SIZE_CONFS:
        spark.conf.set(name, min(task_bytes, parse_bytes(spark.conf.get(name))))
    if min_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or shuffle_partitions(spark)
    ):
        spark.conf.set(_INITIAL_PARTITIONS_CONF, min_partitions)


def _restore_settings(spark: SparkSession, settings: dict[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
