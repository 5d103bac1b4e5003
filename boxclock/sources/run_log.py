"""The audit log: one row for every started step."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from boxclock.functions.dates import utc_now
from boxclock.operators.rows import constant_rows, first_per_key
from boxclock.schema import RUN_LOG
from boxclock.sources.folders import Folder


@dataclass
class Step:
    """A run log record. ``details`` holds extra metrics that appear only in the JSON file."""

    run_id: int
    step_name: str
    start_ts: datetime
    end_ts: datetime | None = None
    rows_read: int | None = None
    rows_inserted: int | None = None
    rows_rejected: int | None = None
    status: str = "running"
    error_message: str | None = None
    details: dict[str, int] | None = None

    def count(self, read: int, inserted: int, rejected: int = 0) -> None:
        self.rows_read, self.rows_inserted, self.rows_rejected = (
            read,
            inserted,
            rejected,
        )


class RunLog:
    """An audit log stored as a folder of JSON files, one for the start and one for the end of each step.

    It is written outside warehouse transactions, so records of failed steps survive a rollback. A step
    whose process crashed keeps the status 'running'.
    """

    def __init__(self, spark: SparkSession, path: str, after_run_id: int = 0):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._lock = threading.Lock()
        self.last_run_id = max(
            int((self._folder.last_numbered() or "0").partition("-")[0]), after_run_id
        )

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Log the start and end of a step. Exceptions are recorded with their message and re-raised."""
        with self._lock:
            self.last_run_id += 1
            step = Step(self.last_run_id, name, utc_now())
        self._record(step)
        try:
            yield step
            step.status = "success"
        except BaseException as error:
            step.status, step.error_message = "failed", str(error) or repr(error)
            raise
        finally:
            step.end_ts = utc_now()
            self._record(step)

    def read(self) -> DataFrame:
        """Return the latest record for each step."""
        if self._folder.last_numbered() is None:
            return constant_rows(self._spark, RUN_LOG.columns, [])
        records = self._spark.read.schema(RUN_LOG.ddl).json(self._folder.path)
        return first_per_key(records, "run_id", desc_nulls_last("end_ts"))

    def _record(self, step: Step) -> None:
        record = json.dumps(asdict(step), default=datetime.isoformat)
        self._folder.add_text(f"{step.run_id:010d}-{step.status}.json", record)
