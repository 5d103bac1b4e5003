"""Hadoop file system helpers and DataFrame materialization in scratch storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

# Parquet options for tables that grow with event volume. Small row groups improve file splitting and data skipping.
ZSTD_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}

# Collects cleanup callbacks for intermediate tables created within `materialize_result` or `scratch_scope`.
_JOB_CLEANUP: ContextVar[ExitStack | None] = ContextVar("job_cleanup", default=None)


class Folder:
    """A Hadoop file system folder, used for listings and small metadata files but never for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._new_path(self.path)
        self._file_system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._file_system.makeQualified(self._folder).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        return sorted(self.sizes())

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden entry, keyed by name."""
        if not self._file_system.exists(self._folder):
            return {}
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in self._file_system.listStatus(self._folder)
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith((".", "_"))
        }

    def last_numbered(self) -> str | None:
        """Return the last name in sort order that starts with a digit. Much cheaper than `names` in a large folder."""
        sorted_statuses = self._file_system.globStatus(self._child("[0-9]*"))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def read_bytes(self, name: str, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of a file of any size."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically. Raise `FileExistsError` if it already exists."""
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._file_system.create(self._child(temp_name))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move an entry to ``new_name`` in ``target``. Raise `FileExistsError` if the destination exists."""
        destination = target._child(new_name)
        if self._file_system.exists(destination):
            raise FileExistsError(f"{target.path}/{new_name}")
        if not self._file_system.rename(self._child(name), destination):
            raise OSError(f"cannot move {self.path}/{name} to {target.path}/{new_name}")

    def _child(self, name: str):
        return self._new_path(self._folder, name)


class _ScratchFolder(Folder):
    """A new, uniquely named folder under ``spark.checkpoint.dir``. It is the only kind that is ever removed."""

    def __init__(self, spark: SparkSession):
        sc = spark.sparkContext
        scratch_root = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not scratch_root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            scratch_root = f"file://{tempfile.gettempdir()}"
        super().__init__(
            spark, f"{scratch_root.rstrip('/')}/boxclock-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._folder)
        self._file_system.deleteOnExit(self._folder)

    def hold(self, rows: DataFrame, dense: bool) -> DataFrame:
        rows.write.options(**(ZSTD_PARQUET_OPTIONS if dense else {})).parquet(
            f"{self.path}/rows"
        )
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{self.path}/rows")

    def remove(self) -> None:
        self._file_system.delete(self._folder, True)
        self._file_system.cancelDeleteOnExit(self._folder)


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _ScratchFolder(spark).path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Like `create_scratch_folder`, but delete the folder when the context exits."""
    folder = _ScratchFolder(spark)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed once and survives executor loss.

    ``dense`` enables zstd compression, which is slightly slower but uses less space.
    """
    if cleanup := _JOB_CLEANUP.get():
        return cleanup.enter_context(materialized(rows, dense))
    return _ScratchFolder(rows.sparkSession).hold(rows, dense)


def materialize_result(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, `materialize` its result, and delete the intermediate tables it materialized in this thread."""
    with ExitStack() as cleanup:
        token = _JOB_CLEANUP.set(cleanup)
        try:
            result = job()
        finally:
            _JOB_CLEANUP.reset(token)
        return materialize(result)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything this thread materialized within the context."""
    with ExitStack() as cleanup:
        cleanup.callback(_JOB_CLEANUP.reset, _JOB_CLEANUP.set(cleanup))
        yield


def materialize_measured(
    rows: DataFrame, dense: bool = False, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute the SQL aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    return materialize(observed_df, dense), observation.get


@contextmanager
def materialized(rows: DataFrame, dense: bool = False) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the data on context exit so a long-running stream does not fill scratch storage."""
    folder = _ScratchFolder(rows.sparkSession)
    try:
        yield folder.hold(rows, dense)
    finally:
        folder.remove()
