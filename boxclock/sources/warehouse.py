"""Parquet tables with atomic multi-table commits.

Spark writes each batch of rows to a new folder. A small JSON commit file then lists the folders of
every table, together with the watermarks. Readers use the latest commit, so uncommitted rows are
invisible, and rows and watermarks are consistent after a restart. Only one application may write
to a warehouse at a time. Files are never deleted.

Deletes and updates are merge-on-read: the old row's file and position go into a position delete
table, which readers anti-join. Once it is too large to broadcast, only the affected files are rewritten.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from boxclock.functions.dates import timestamp_literal
from boxclock.operators.lookups import is_large_input, with_keys_in
from boxclock.operators.rows import constant_rows
from boxclock.schema import Table
from boxclock.sources.folders import ZSTD_PARQUET_OPTIONS, Folder, create_scratch_folder
from boxclock.sources.run_log import RunLog

# Session config: when a table has more position deletes than this, the affected files are rewritten.
MAX_REMOVED_ROWS = "spark.boxclock.maxRemovedRows"

_DEFAULT_MAX_REMOVED_ROWS = 250_000
_ROW_POSITION_COLUMNS = {"file_name": "string", "row_index": "bigint"}

# Maximum total row count of the data files for which deletion vectors are broadcast (at most 64 MB).
_MAX_BITMAP_ROWS = 1 << 29


class ArrivalOffset(NamedTuple):
    """An offset in event arrival order. The timestamp alone is not enough, as a delivery may be partially loaded."""

    loaded_at: datetime
    raw_id: int

    @classmethod
    def from_json(cls, serialized: Sequence | None) -> ArrivalOffset | None:
        return serialized and cls(datetime.fromisoformat(serialized[0]), serialized[1])

    def to_json(self) -> list:
        return [self.loaded_at.isoformat(), self.raw_id]

    def is_before_row(self) -> Column:
        offset_ts = timestamp_literal(self.loaded_at)
        row_ts = col("loaded_at")
        return (row_ts > offset_ts) | (row_ts == offset_ts) & (
            col("raw_id") > self.raw_id
        )


class Part(NamedTuple):
    """One data folder of a table, excluding the ``retired`` files, which have been rewritten elsewhere.

    Its maximum `ArrivalOffset` and ``run_id``, if the table has them, enable data skipping in incremental reads.
    """

    path: str
    rows_written: int = 0
    last_arrival: list | None = None
    last_run: int | None = None
    retired: list[str] | None = None


@dataclass(frozen=True)
class WriteResult:
    """The output of a write and the metrics observed during it."""

    spark: SparkSession
    table: Table
    part: Part
    measures: Mapping[str, Any]

    @property
    def rows(self) -> int:
        return self.part.rows_written

    @property
    def last_arrival(self) -> ArrivalOffset | None:
        return ArrivalOffset.from_json(self.part.last_arrival)

    @property
    def parts(self) -> list[Part]:
        return [self.part] if self.rows else []

    def read(self) -> DataFrame:
        return _read_parts(self.spark, self.table, self.parts)

    def files(self) -> dict[str, int]:
        return _active_file_sizes(self.spark, self.part)


class Warehouse:
    """A snapshot of the tables under ``root`` taken on opening, plus the commits made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).qualified_path
        self._commits = Folder(spark, f"{self.root}/commits")
        self._lock = threading.Lock()
        commit_file = self._commits.last_numbered()
        snapshot = (
            json.loads(self._commits.read_bytes(commit_file))
            if commit_file
            else {"version": 0, "tables": {}, "marks": {}}
        )
        self.version: int = snapshot["version"]
        # Rebase the paths, as the warehouse may have been moved or copied since the commit.
        original_prefix = f"{snapshot.get('root')}/tables/"
        self._tables = {
            name: [
                Part(path.replace(original_prefix, f"{self.root}/tables/", 1), *rest)
                for path, *rest in parts
            ]
            for name, parts in snapshot["tables"].items()
        }
        self._marks: dict[str, Any] = snapshot["marks"]
        self.log = RunLog(
            spark, f"{self.root}/run_log", after_run_id=snapshot.get("last_run_id", 0)
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a scratch folder."""
        return cls(spark, create_scratch_folder(spark))

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def has_rows(self, table: Table) -> bool:
        """Return whether rows were written since the table was last truncated, even if they were later deleted."""
        return bool(self.parts(table))

    def parts(self, table: Table) -> list[Part]:
        return self._tables.get(table.name, [])

    def files(self, table: Table) -> dict[str, int]:
        """Return the table's data file sizes by file name. Spark generates unique file names."""
        return {
            name: size
            for part in self.parts(table)
            for name, size in _active_file_sizes(self.spark, part).items()
        }

    def read(self, table: Table, after: ArrivalOffset | None = None) -> DataFrame:
        """Read a table, optionally only the rows after an offset. A table that was never written reads as empty."""
        parts = self.parts(table)
        delete_parts = self.parts(position_delete_table(table))
        if after is None:
            return _read_parts(self.spark, table, parts, delete_parts)
        new_parts = [
            part for part in parts if ArrivalOffset.from_json(part.last_arrival) > after
        ]
        return _read_parts(self.spark, table, new_parts, delete_parts).filter(
            after.is_before_row()
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata value committed by `Transaction.set_mark`."""
        return self._marks.get(name, default)

    def watermark(self, name: str) -> datetime | None:
        """Return a watermark committed by `Transaction.advance_watermark`."""
        return (
            datetime.fromisoformat(self._marks[name]) if name in self._marks else None
        )

    def progress(self, table: Table) -> ArrivalOffset | None:
        """Return the last offset loaded into a table, as committed by `Transaction.advance_progress`."""
        return ArrivalOffset.from_json(self.mark(f"{table.name}.progress"))

    def last_seen(self, table: Table, consumer: str) -> int:
        """Return the table's last ``run_id`` read by ``consumer``, as committed by `Transaction.mark_seen`."""
        return self.mark(f"{table.name}.seen_by.{consumer}", 0)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            with self.transaction() as transaction:
                transaction.keep(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it on exit, unless the block raises."""
        transaction = Transaction(self)
        yield transaction
        self.commit(transaction)

    def commit(self, transaction: Transaction) -> None:
        """Commit a transaction atomically. Raises `FileExistsError` if another writer has committed concurrently."""
        if not (transaction.tables or transaction.marks or transaction.clears_all):
            return
        with self._lock:
            tables = (
                {name: [] for name in self._tables}
                if transaction.clears_all
                else self._tables
            )
            tables = tables | transaction.tables
            marks = ({} if transaction.clears_all else self._marks) | transaction.marks
            version = self.version + 1
            state = {
                "version": version,
                "root": self.root,
                "last_run_id": self.log.last_run_id,
            }
            self._commits.add_text(
                f"{version:010d}.json",
                json.dumps(state | {"tables": tables, "marks": marks}),
            )
            self.version, self._tables, self._marks = version, tables, marks

    def unused_paths(self) -> list[str]:
        """List paths orphaned by overwrites and failed steps. Only running jobs and branches may still need them."""
        owned_parts = [
            part
            for parts in self._tables.values()
            for part in parts
            if part.path.startswith(f"{self.root}/")
        ]
        referenced = {name for part in owned_parts for name in part.path.split("/")}
        tables = (
            f"{self.root}/tables/{name}"
            for name in Folder(self.spark, f"{self.root}/tables").names()
        )
        folders = (
            (table, name)
            for table in tables
            for name in Folder(self.spark, table).names()
            if name not in referenced
        )
        files = (
            (part.path, name) for part in owned_parts for name in part.retired or ()
        )
        return [f"{parent}/{name}" for parent, name in (*folders, *files)]

    def branch(self, root: str) -> Warehouse:
        """Create a shallow clone at ``root`` that shares the current data files but commits independently."""
        branch = Warehouse(self.spark, root)
        if branch.version:
            raise FileExistsError(f"{root} already holds a warehouse")
        branch.log.last_run_id = self.log.last_run_id
        with branch.transaction() as transaction:
            transaction.tables.update(self._tables)
            transaction.marks.update(self._marks)
        return branch


class Transaction:
    """Uncommitted changes to tables and marks (metadata). Threads may share it if they modify different tables.

    The ``metrics`` of a write are SQL aggregates over its rows, computed in the same pass.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tables: dict[str, list[Part]] = {}
        self.marks: dict[str, Any] = {}
        self.clears_all = False

    def set_mark(self, name: str, value: int | str | list | None) -> None:
        self.marks[name] = value

    def advance_watermark(
        self, name: str, timestamp: datetime | None
    ) -> datetime | None:
        """Advance a watermark monotonically and return its resulting value."""
        latest = max(
            filter(None, (self.warehouse.watermark(name), timestamp)), default=None
        )
        if latest is not None:
            self.set_mark(name, latest.isoformat())
        return latest

    def advance_progress(
        self, table: Table, *offsets: ArrivalOffset | None
    ) -> ArrivalOffset | None:
        """Advance a table's `Warehouse.progress` monotonically and return the resulting offset."""
        latest = max(
            filter(None, (self.warehouse.progress(table), *offsets)), default=None
        )
        if latest is not None:
            self.set_mark(f"{table.name}.progress", latest.to_json())
        return latest

    def clear_all(self) -> None:
        """Truncate all tables and drop all marks, except those that this transaction sets or keeps."""
        self.clears_all = True

    def keep(self, table: Table) -> None:
        """Retain a table unchanged, or create it empty if it does not exist."""
        self.tables[table.name] = self._parts(table)
        if delete_parts := self._parts(position_delete_table(table)):
            self.tables[position_delete_table(table).name] = delete_parts

    def mark_seen(self, table: Table, consumer: str) -> int:
        """Mark all rows of an append-only table as read by ``consumer``, and return its previous last ``run_id``.

        Progress is tracked by ``run_id``, which increases with each load and, unlike a row's folder, survives compaction.
        """
        last_run_id = self.warehouse.last_seen(table, consumer)
        self.set_mark(
            f"{table.name}.seen_by.{consumer}",
            max([last_run_id, *(part.last_run for part in self._parts(table))]),
        )
        return last_run_id

    def consume(self, table: Table, consumer: str) -> tuple[DataFrame, DataFrame]:
        """Return the rows that ``consumer`` has already read and the new rows, and mark the new rows as read."""
        spark = self.warehouse.spark
        parts = self._parts(table)
        last_run_id = self.mark_seen(table, consumer)
        consumed_parts = parts if last_run_id else []
        new_parts = [part for part in parts if part.last_run > last_run_id]
        return (
            _read_parts(spark, table, consumed_parts).filter(
                f"run_id <= {last_run_id}"
            ),
            _read_parts(spark, table, new_parts).filter(f"run_id > {last_run_id}"),
        )

    def append(self, table: Table, rows: DataFrame, **metrics: str) -> WriteResult:
        return self._add(self._write(table, rows, metrics))

    def replace(self, table: Table, rows: DataFrame, **metrics: str) -> WriteResult:
        self._start_over(table, [])
        return self.append(table, rows, **metrics)

    def append_split(
        self, rows: DataFrame, condition: str, true_table: Table, false_table: Table
    ) -> tuple[WriteResult, WriteResult]:
        """Append the rows that match a non-nullable condition to ``true_table`` and the rest to ``false_table``.

        This takes a single pass if a task may use two concurrent file writers. Otherwise Spark would sort
        and spill the rows to partition them, so a large input is scanned once per table instead.
        """
        if (
            is_large_input(rows)
            and int(
                rows.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters")
            )
            < 2
        ):
            return self.append(true_table, rows.filter(condition)), self.append(
                false_table, rows.filter(f"NOT ({condition})")
            )
        path = self._new_folder(true_table)
        metrics = _part_metric_exprs(true_table, "met") | _part_metric_exprs(
            false_table, "NOT met"
        )
        columns = {**true_table.columns, **false_table.columns, "met": "boolean"}
        observed = _write_with_metrics(
            rows.withColumn("met", expr(condition)),
            columns,
            path,
            metrics,
            partition_by=["met"],
        )
        return (
            self._add(self._written(true_table, f"{path}/met=true", observed)),
            self._add(self._written(false_table, f"{path}/met=false", observed)),
        )

    def remove(
        self, table: Table, keys: DataFrame, key_columns: Sequence[str] | None = None
    ) -> None:
        """Delete the rows whose key occurs in ``keys``. The cost scales with the number of deleted rows."""
        spark = self.warehouse.spark
        delete_table = position_delete_table(table)
        self.keep(table)
        if self._parts(table):
            rows_with_positions = _read_with_positions(
                spark, table, self._parts(table), self._parts(delete_table)
            )
            self.append(
                delete_table,
                with_keys_in(rows_with_positions, keys, key_columns or table.key),
            )
        if not _within_delete_limit(spark, self._parts(delete_table)):
            self.rewrite(table)

    def upsert(
        self, table: Table, rows: DataFrame, overwrites: str = "true", **metrics: str
    ) -> WriteResult:
        """Insert rows, replacing any existing rows with the same key.

        ``overwrites`` is a predicate for the rows whose key may already exist. They are counted in
        the ``overwritten`` metric. If there are none, the existing rows are not scanned.
        """
        result = self._write(
            table, rows, {"overwritten": f"count_if({overwrites})", **metrics}
        )
        if result.measures["overwritten"]:
            self.remove(table, result.read().filter(overwrites))
        return self._add(result)

    def rewrite(
        self,
        table: Table,
        file_names: Collection[str] = (),
        target_bytes: int | None = None,
    ) -> WriteResult:
        """Rewrite the given files, and all files with position deletes, to a new folder.

        With ``target_bytes`` they are compacted into files of about that size, without increasing the
        file count, and sorted by key so that later key lookups can skip most of the data.
        """
        spark = self.warehouse.spark
        delete_parts = self._parts(position_delete_table(table))
        files_with_deletes = (
            _read_parts(spark, position_delete_table(table), delete_parts)
            .select("file_name")
            .distinct()
            .collect()
        )
        file_names, retained_parts, sizes = (
            {*file_names, *(row.file_name for row in files_with_deletes)},
            [],
            {},
        )
        for part in self._parts(table):
            files = _active_file_sizes(spark, part)
            to_rewrite = sorted(file_names & files.keys())
            sizes |= {f"{part.path}/{name}": files[name] for name in to_rewrite}
            if len(to_rewrite) < len(files):
                retained_parts.append(
                    part._replace(retired=[*(part.retired or ()), *to_rewrite] or None)
                )
        rows = _read_parts(spark, table, [Part(path) for path in sizes], delete_parts)
        if target_bytes:
            n_files = max(min(sum(sizes.values()) // target_bytes, len(sizes)), 1)
            sort_columns = table.key or rows.columns[:1]
            rows = rows.repartitionByRange(n_files, *sort_columns).sortWithinPartitions(
                *sort_columns
            )
        self._start_over(table, retained_parts)
        return self.append(table, rows)

    def _parts(self, table: Table) -> list[Part]:
        return self.tables.get(table.name, self.warehouse.parts(table))

    def _start_over(self, table: Table, retained_parts: list[Part]) -> None:
        self.tables[table.name] = retained_parts
        if self._parts(position_delete_table(table)):
            self.tables[position_delete_table(table).name] = []

    def _new_folder(self, table: Table) -> str:
        return f"{self.warehouse.root}/tables/{table.name}/{uuid.uuid4().hex}"

    def _write(
        self, table: Table, rows: DataFrame, metrics: Mapping[str, str]
    ) -> WriteResult:
        path = self._new_folder(table)
        return self._written(
            table,
            path,
            _write_with_metrics(
                rows, table.columns, path, _part_metric_exprs(table, "true") | metrics
            ),
        )

    def _written(
        self, table: Table, path: str, observed: Mapping[str, Any]
    ) -> WriteResult:
        row_count, last_offset, last_run_id = (
            observed.get(f"{table.name} {metric}")
            for metric in ("rows", "arrival", "run")
        )
        part = Part(
            path,
            row_count,
            last_offset and ArrivalOffset(*last_offset).to_json(),
            last_run_id,
        )
        return WriteResult(self.warehouse.spark, table, part, observed)

    def _add(self, result: WriteResult) -> WriteResult:
        self.tables[result.table.name] = self._parts(result.table) + result.parts
        return result


def position_delete_table(table: Table) -> Table:
    """Return the auxiliary table that holds the positions of deleted rows still present in a table's data files."""
    return Table(f"{table.name}.removed", _ROW_POSITION_COLUMNS)


def _within_delete_limit(spark: SparkSession, delete_parts: Sequence[Part]) -> bool:
    limit = int(spark.conf.get(MAX_REMOVED_ROWS, str(_DEFAULT_MAX_REMOVED_ROWS)))
    return sum(part.rows_written for part in delete_parts) <= limit


def _active_file_sizes(spark: SparkSession, part: Part) -> dict[str, int]:
    retired = set(part.retired or ())
    return {
        name: size
        for name, size in Folder(spark, part.path).sizes().items()
        if name not in retired
    }


def _read_parts(
    spark: SparkSession,
    table: Table,
    parts: Sequence[Part],
    delete_parts: Sequence[Part] = (),
) -> DataFrame:
    if not parts:
        return constant_rows(spark, table.columns, [])
    if delete_parts or any(part.retired for part in parts):
        return _read_with_positions(spark, table, parts, delete_parts).drop(
            *_ROW_POSITION_COLUMNS
        )
    return spark.read.schema(table.ddl).parquet(*(part.path for part in parts))


def _read_with_positions(
    spark: SparkSession,
    table: Table,
    parts: Sequence[Part],
    delete_parts: Sequence[Part],
) -> DataFrame:
    """Read active rows with their file name and row index. Spark prunes retired files by name without opening them."""
    stored = spark.read.schema(table.ddl).parquet(*(part.path for part in parts))
    retired = [name for part in parts for name in part.retired or ()]
    rows = stored.select(
        "*", *(f"_metadata.{name}" for name in _ROW_POSITION_COLUMNS)
    ).filter(~col("file_name").isin(retired))
    if not delete_parts:
        return rows
    position_deletes = _read_parts(spark, position_delete_table(table), delete_parts)
    if _within_delete_limit(spark, delete_parts):
        return rows.join(
            broadcast(position_deletes), list(_ROW_POSITION_COLUMNS), "left_anti"
        )
    deletion_vectors = _build_deletion_vectors(position_deletes)
    is_deleted = """file_name = bitmap_file AND row_index DIV 4096 = bitmap_no
                    AND getbit(bitmap[int(row_index % 4096 DIV 64)], int(row_index % 64)) = 1"""
    can_broadcast = stored.count() <= _MAX_BITMAP_ROWS
    return rows.join(
        broadcast(deletion_vectors) if can_broadcast else deletion_vectors,
        expr(is_deleted),
        "left_anti",
    )


def _build_deletion_vectors(position_deletes: DataFrame) -> DataFrame:
    """Encode each position delete as one bit, in a ``bitmap`` of 64 words for every 4,096 rows of a file."""
    return (
        position_deletes.groupBy(
            expr("file_name AS bitmap_file"), expr("row_index DIV 64 AS word_no")
        )
        .agg(expr("bit_or(shiftleft(1L, int(row_index % 64))) AS word"))
        .groupBy("bitmap_file", expr("word_no DIV 64 AS bitmap_no"))
        .agg(
            expr("map_from_entries(collect_list(struct(word_no % 64, word))) AS words")
        )
        .selectExpr(
            "* EXCEPT (words)",
            "transform(sequence(0L, 63L), n -> coalesce(words[n], 0L)) AS bitmap",
        )
    )


def _part_metric_exprs(table: Table, condition: str) -> dict[str, str]:
    metrics = {f"{table.name} rows": f"count_if({condition})"}
    if "raw_id" in table.columns:
        metrics[f"{table.name} arrival"] = (
            f"max(IF({condition}, struct(loaded_at, raw_id), NULL))"
        )
    if "run_id" in table.columns:
        metrics[f"{table.name} run"] = f"max(IF({condition}, run_id, NULL))"
    return metrics


def _write_with_metrics(
    rows: DataFrame,
    columns: Mapping[str, str],
    path: str,
    metrics: Mapping[str, str],
    partition_by: Sequence[str] = (),
) -> dict[str, Any]:
    """Write the declared columns. Metrics are observed in the write stage, so task retries do not double-count rows."""
    observation = Observation()
    typed_rows = rows.selectExpr(
        *(f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in columns.items())
    )
    observed_rows = typed_rows.observe(
        observation, *(expr(f"{sql} AS `{name}`") for name, sql in metrics.items())
    )
    observed_rows.write.options(**ZSTD_PARQUET_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return observation.get
