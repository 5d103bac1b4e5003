"""Test that larger loads increase task count rather than task size, and that the session config is restored."""

from contextlib import ExitStack

import pytest

from boxclock import schema
from boxclock.operators.lookups import LARGE_INPUT_BYTES_CONF, SMALL_INPUT_BYTES_CONF
from boxclock.operators.tasks import TASK_BYTES, bounded_tasks
from boxclock.plans.runs import run_transform
from boxclock.sources.folders import materialize
from boxclock.sources.raw import RawFolder
from boxclock.sources.warehouse import Transaction
from tests.support import make_event, settings, small_fleet, make_snapshot, write_tables

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
UNDERSIZED_TASK_CONF = {TASK_BYTES: 16_000, "spark.sql.shuffle.partitions": 1}


def materialize_keys(spark, count):
    return materialize(spark.range(count).selectExpr("md5(string(id)) AS key"))


def test_load_distributes_events_across_tasks(spark, warehouse, tmp_path, monkeypatch):
    events = [
        make_event(
            n,
            f"E{n}",
            schema.EVENT_TYPES[n % 4],
            container_no=f"BOX{n // 8}",
            booking_ref=f"B{n // 4}",
        )
        for n in range(16_000)
    ]
    tables = small_fleet() | {
        "container": make_snapshot(
            *((f"BOX{n}", "20DC", "OWN", "2025-01-01") for n in range(2000))
        )
    }
    raw = RawFolder(spark, write_tables(tmp_path, events=events, **tables))
    split_sizes = {}
    original_write = Transaction._written

    def record_split_size(transaction, table, *args):
        split_sizes[table.name] = spark.conf.get(MAX_PARTITION_BYTES_KEY)
        return original_write(transaction, table, *args)

    monkeypatch.setattr(Transaction, "_written", record_split_size)
    with settings(
        spark,
        UNDERSIZED_TASK_CONF | {SMALL_INPUT_BYTES_CONF: 0, LARGE_INPUT_BYTES_CONF: 0},
    ):
        run_transform(warehouse, raw)
    for table, expected_count in (
        (schema.EVENT_FACT, 16_000),
        (schema.CHARGE_FACT, 8000),
    ):
        rows_per_task = [
            row["count"]
            for row in warehouse.read(table)
            .groupBy("_metadata.file_name")
            .count()
            .collect()
        ]
        assert sum(rows_per_task) == expected_count
        assert max(rows_per_task) < expected_count / 4
    output_tables = (
        schema.REFERENCE_TABLES["container"].staged,
        schema.STAGED_EVENTS,
        schema.EVENT_FACT,
        schema.QUARANTINE,
    )
    assert {
        split_sizes[table.name] for table in (*output_tables, schema.CHARGE_FACT)
    } == {"16000"}


@pytest.mark.parametrize("count", [2000, 20_000])
def test_keys_per_task_stay_bounded_as_cardinality_grows(spark, count):
    keys_df = materialize_keys(spark, count)
    with settings(spark, UNDERSIZED_TASK_CONF), bounded_tasks(spark, keys_df):
        partition_counts = (
            keys_df.distinct()
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == count
    assert max(row["count"] for row in partition_counts) < 1000


def test_last_overlapping_context_restores_session_config_on_error(spark):
    keys_df = materialize_keys(spark, 2000)
    with settings(spark, UNDERSIZED_TASK_CONF | {MAX_PARTITION_BYTES_KEY: "1m"}):
        original_conf = spark.conf.getAll
        with pytest.raises(ZeroDivisionError), ExitStack() as outer_stack:
            outer_stack.enter_context(bounded_tasks(spark, keys_df))
            with bounded_tasks(spark, keys_df):
                outer_stack.close()
                assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "16000"
                raise ZeroDivisionError
        assert spark.conf.getAll == original_conf


def test_preserves_session_config_with_smaller_task_sizes(spark):
    keys_df = materialize_keys(spark, 2000)
    with settings(
        spark,
        UNDERSIZED_TASK_CONF
        | {MAX_PARTITION_BYTES_KEY: "1k", INITIAL_PARTITION_NUM_KEY: 500},
    ), bounded_tasks(spark, keys_df):
        assert (
            spark.conf.get(MAX_PARTITION_BYTES_KEY),
            spark.conf.get(INITIAL_PARTITION_NUM_KEY),
        ) == ("1024", "500")


def test_small_or_unknown_size_inputs_leave_session_config_unchanged(spark):
    for df in (
        materialize_keys(spark, 10),
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "key string"),
    ):
        original_conf = spark.conf.getAll
        with bounded_tasks(spark, df):
            assert spark.conf.getAll == original_conf
