import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from boxclock.operators.rows import constant_rows
from boxclock.plans.compaction import compact
from boxclock.schema import Table
from boxclock.sources.folders import (
    materialize,
    materialize_result,
    materialized,
    create_scratch_folder,
    temporary_folder,
)
from boxclock.sources.warehouse import MAX_REMOVED_ROWS, ArrivalOffset, Warehouse
from tests.support import collect_rows, settings

NOTES_TABLE = Table(
    "test.note", {"key": "string", "loaded_at": "timestamp_ntz"}, ("key",)
)
ARRIVALS_TABLE = Table(
    "test.arrival",
    {"loaded_at": "timestamp_ntz", "raw_id": "bigint", "run_id": "bigint"},
    ("raw_id",),
)
MONDAY = datetime(2026, 3, 2)
TUESDAY = datetime(2026, 3, 3)


def create_notes_df(warehouse, keys, at=MONDAY):
    return constant_rows(
        warehouse.spark, NOTES_TABLE.columns, [(key, at) for key in keys]
    )


def append(warehouse, keys, at=MONDAY):
    with warehouse.transaction() as transaction:
        transaction.append(NOTES_TABLE, create_notes_df(warehouse, keys, at))
        transaction.advance_watermark("notes", at)


def test_failed_step_rolls_back_and_logs_failure(spark, warehouse):
    append(warehouse, ["a"])
    with pytest.raises(OSError), warehouse.log.step(
        "load"
    ), warehouse.transaction() as transaction:
        transaction.replace(NOTES_TABLE, create_notes_df(warehouse, ["b"]))
        transaction.advance_watermark("notes", TUESDAY)
        assert collect_rows(Warehouse(spark, warehouse.root).log.read(), "status") == [
            ("running",)
        ]
        raise OSError("disk full")
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert collect_rows(reopened_warehouse.read(NOTES_TABLE)) == [("a", MONDAY)]
    assert reopened_warehouse.watermark("notes") == MONDAY
    assert collect_rows(
        reopened_warehouse.log.read(), "step_name", "status", "error_message"
    ) == [("load", "failed", "disk full")]


def test_stale_writer_cannot_overwrite_commit(spark, warehouse):
    stale_warehouse = Warehouse(spark, warehouse.root)
    append(warehouse, ["a"])
    with pytest.raises(FileExistsError):
        append(stale_warehouse, ["b"])
    assert collect_rows(Warehouse(spark, warehouse.root).read(NOTES_TABLE), "key") == [
        ("a",)
    ]


def append_in_many_files(warehouse, rows=4000, files=20):
    range_df = warehouse.spark.range(0, rows, numPartitions=files)
    notes_df = range_df.selectExpr("string(id) AS key", f"'{MONDAY}' AS loaded_at")
    with warehouse.transaction() as transaction:
        transaction.append(NOTES_TABLE, notes_df)


def upsert(warehouse, keys):
    with warehouse.transaction() as transaction:
        transaction.upsert(NOTES_TABLE, create_notes_df(warehouse, keys, TUESDAY))


@pytest.mark.parametrize("max_removed", [0, 100])
def test_upsert_replaces_only_matching_keys(spark, warehouse, max_removed):
    for keys in (["settled"], ["b", None], ["gone"]):
        append(warehouse, keys)
    unchanged_part = warehouse.parts(NOTES_TABLE)[0]
    with settings(spark, {MAX_REMOVED_ROWS: max_removed}):
        for keys in ([None, "gone", "new"], ["b", "new"]):
            upsert(warehouse, keys)
    assert collect_rows(Warehouse(spark, warehouse.root).read(NOTES_TABLE)) == [
        *((key, TUESDAY) for key in (None, "b", "gone", "new")),
        ("settled", MONDAY),
    ]
    assert unchanged_part in warehouse.parts(NOTES_TABLE)


def test_upsert_rewrites_affected_files_only_above_removed_rows_threshold(
    spark, warehouse
):
    append_in_many_files(warehouse)
    original_files = warehouse.files(NOTES_TABLE).keys()
    with settings(spark, {MAX_REMOVED_ROWS: 3}):
        upsert(warehouse, ["7", "2100", "3999"])
        assert original_files < warehouse.files(NOTES_TABLE).keys()
        assert sum(part.rows_written for part in warehouse.parts(NOTES_TABLE)) == 4003
        upsert(warehouse, ["8"])
    assert len(original_files & warehouse.files(NOTES_TABLE).keys()) == 17
    assert collect_rows(warehouse.read(NOTES_TABLE).groupBy("loaded_at").count()) == [
        (MONDAY, 3996),
        (TUESDAY, 4),
    ]


def test_compaction_uses_target_file_size_and_is_idempotent(warehouse):
    append_in_many_files(warehouse)
    upsert(warehouse, ["7", "new"])
    expected_rows = collect_rows(warehouse.read(NOTES_TABLE))
    target_file_size = sum(warehouse.files(NOTES_TABLE).values()) // 3
    assert compact(warehouse, target_file_size, [NOTES_TABLE]) == [
        ("test.note", 4001, 4001, 22, 3)
    ]
    compacted_files = warehouse.files(NOTES_TABLE)
    assert compact(warehouse, target_file_size, [NOTES_TABLE]) == [
        ("test.note", 4001, 4001, 3, 3)
    ]
    assert (
        warehouse.files(NOTES_TABLE),
        collect_rows(warehouse.read(NOTES_TABLE)),
    ) == (compacted_files, expected_rows)


def test_incremental_reads_open_only_newer_parts_and_survive_compaction(
    spark, warehouse
):
    def append_arrivals(*rows):
        with warehouse.transaction() as transaction:
            transaction.append(
                ARRIVALS_TABLE, constant_rows(spark, ARRIVALS_TABLE.columns, rows)
            )

    def consume_arrivals():
        with warehouse.transaction() as transaction:
            return [
                collect_rows(df, "raw_id")
                for df in transaction.consume(ARRIVALS_TABLE, "reader")
            ]

    append_arrivals((MONDAY, 5, 1))
    assert consume_arrivals() == [[], [(5,)]]
    append_arrivals((MONDAY, 6, 2), (TUESDAY, 1, 2))
    input_files = warehouse.read(ARRIVALS_TABLE, ArrivalOffset(MONDAY, 5)).inputFiles()
    assert {Path(path).parent.name for path in input_files} == {
        Path(warehouse.parts(ARRIVALS_TABLE)[1].path).name
    }
    compact(warehouse, tables=[ARRIVALS_TABLE])
    assert collect_rows(
        warehouse.read(ARRIVALS_TABLE, ArrivalOffset(MONDAY, 5)), "raw_id"
    ) == [(1,), (6,)]
    assert consume_arrivals() == [[(5,)], [(1,), (6,)]]
    assert consume_arrivals() == [[(1,), (5,), (6,)], []]


def test_long_error_message_is_logged_without_truncation(warehouse):
    with pytest.raises(OSError), warehouse.log.step("load"):
        raise OSError("x" * 10_000 + " caused by this")
    assert warehouse.log.read().first().error_message.endswith("caused by this")


def test_branch_writes_do_not_modify_source_warehouse(spark, warehouse, tmp_path):
    append(warehouse, ["a", "b"])
    branch = warehouse.branch(str(tmp_path / "a branch"))
    with branch.transaction() as transaction:
        transaction.remove(NOTES_TABLE, create_notes_df(branch, ["a"]))
    assert collect_rows(branch.read(NOTES_TABLE), "key") == [("b",)]
    assert collect_rows(Warehouse(spark, warehouse.root).read(NOTES_TABLE), "key") == [
        ("a",),
        ("b",),
    ]


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    append(warehouse, ["a"])
    copied_warehouse = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy"))
    )
    assert collect_rows(copied_warehouse.read(NOTES_TABLE), "key") == [("a",)]
    assert all(
        "/copy/" in path for path in copied_warehouse.read(NOTES_TABLE).inputFiles()
    )


def test_only_replaced_folders_and_files_are_listed_as_unused(spark, warehouse):
    append_in_many_files(warehouse, rows=4, files=2)
    (replaced_part,), first_file = warehouse.parts(NOTES_TABLE), min(
        warehouse.files(NOTES_TABLE)
    )
    with settings(spark, {MAX_REMOVED_ROWS: 0}):
        upsert(warehouse, ["0"])
        assert warehouse.unused_paths()[-1] == f"{replaced_part.path}/{first_file}"
        upsert(warehouse, ["2"])
    assert [path for path in warehouse.unused_paths() if ".removed" not in path] == [
        replaced_part.path
    ]


def test_rows_of_retried_tasks_are_stored_and_counted_once(spark, warehouse):
    def fail_on_first_attempt(rows):
        yield from rows
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_rdd = spark.sparkContext.parallelize(
        [(str(n), MONDAY) for n in range(50_000)], 2
    ).mapPartitions(fail_on_first_attempt)
    with warehouse.transaction() as transaction:
        assert (
            transaction.append(NOTES_TABLE, flaky_rdd.toDF(NOTES_TABLE.ddl)).rows
            == 50_000
        )
    assert warehouse.read(NOTES_TABLE).count() == 50_000


def test_scratch_folders_use_checkpoint_dir_and_materialized_cleans_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dir = Path(create_scratch_folder(spark))
    paths_before = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert scratch_dir in paths_before == set(checkpoint_dir.iterdir())


def test_materialize_result_keeps_only_final_output_and_cleans_up_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())

    def build_doubled_ids():
        return materialize(spark.range(3)).selectExpr("2 * id AS id")

    def run_failing_job():
        with temporary_folder(spark):
            materialize_result(build_doubled_ids)
            raise OSError("made up for the test")

    with pytest.raises(OSError, match="made up"):
        materialize_result(run_failing_job)
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert collect_rows(
        materialize_result(
            lambda: materialize_result(build_doubled_ids).filter("id > 0")
        )
    ) == [(2,), (4,)]
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
