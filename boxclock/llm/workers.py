"""Set up Python workers to run this package's Arrow batch functions."""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

import boxclock
from boxclock.sources.folders import Folder, create_scratch_folder

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless the session already sets it.

    A batch function uses tens of times the memory of its input texts, so Spark's default limit is too high.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_DEFAULT_BATCH_BYTES))
    _ship_library(spark)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It must return the columns of ``schema``, keyed by name."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (pa.record_batch(func(batch)) for batch in batches), schema
    )


def read_tokenizer_file(path: str) -> bytes:
    """Read a vocabulary file to ship with tasks. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


@cache
def _ship_library(spark: SparkSession) -> None:
    package = Path(boxclock.__file__).parent
    was_submitted_as_archive = not package.is_dir()
    if was_submitted_as_archive:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark))
    archive_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.add_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.qualified_path}/{archive_name}")
