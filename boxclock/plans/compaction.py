"""Compact the small files produced by incremental loads."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from boxclock.schema import STORED_TABLES, Table
from boxclock.session import run_concurrently
from boxclock.sources.warehouse import Warehouse, position_delete_table

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

# Session config: a load compacts each table that has gained this many part directories since its last compaction.
MAX_NEW_PARTS = "spark.boxclock.maxNewParts"

_DEFAULT_MAX_NEW_PARTS = 32


class CompactionResult(NamedTuple):
    """Row and file counts of a table before and after compaction."""

    table_name: str
    rows_before: int
    rows_after: int
    files_before: int
    files_after: int


def compact(
    warehouse: Warehouse,
    target_bytes: int = TARGET_FILE_BYTES,
    tables: Iterable[Table] = STORED_TABLES,
) -> list[CompactionResult]:
    """Merge each table's files smaller than half of ``target_bytes`` and purge rows superseded by upserts.

    Each table is compacted atomically in its own logged step. Table contents and load progress
    are unchanged. Compaction is idempotent: a second run rewrites nothing.
    """
    if target_bytes < 1:
        raise ValueError("the target size of a file must be positive")
    existing_tables = filter(warehouse.has, tables)
    return run_concurrently(
        warehouse.spark,
        (
            partial(_compact_table, warehouse, table, target_bytes)
            for table in existing_tables
        ),
    )


def compact_if_due(warehouse: Warehouse) -> None:
    """Compact tables with many new parts, so the part count scales with data volume rather than load count."""
    max_new_parts = int(
        warehouse.spark.conf.get(MAX_NEW_PARTS, str(_DEFAULT_MAX_NEW_PARTS))
    )

    def count_new_parts(table: Table) -> int:
        part_count = len(warehouse.parts(table)) + len(
            warehouse.parts(position_delete_table(table))
        )
        return part_count - warehouse.mark(f"{table.name}.compacted_parts", 0)

    compact(
        warehouse,
        tables=[
            table for table in STORED_TABLES if count_new_parts(table) >= max_new_parts
        ],
    )


def _compact_table(
    warehouse: Warehouse, table: Table, target_bytes: int
) -> CompactionResult:
    with warehouse.log.step(f"etl.compact:{table.name}") as step:
        row_count = warehouse.read(table).count()
        file_sizes = warehouse.files(table)
        small_files = sorted(
            name for name, size in file_sizes.items() if size < target_bytes / 2
        )
        # Merged rows can compress so well that the new files are still small. Those alone must not trigger a rewrite.
        small_files_key = f"{table.name}.small_after_compacting"
        needs_merge = len(small_files) > 1 and warehouse.mark(small_files_key) != [
            target_bytes,
            small_files,
        ]
        with warehouse.transaction() as transaction:
            transaction.keep(table)
            if needs_merge or warehouse.has_rows(position_delete_table(table)):
                new_file_sizes = transaction.rewrite(
                    table, small_files, target_bytes
                ).files()
                remaining_small_files = sorted(
                    name
                    for name, size in new_file_sizes.items()
                    if size < target_bytes / 2
                )
                transaction.set_mark(
                    small_files_key, [target_bytes, remaining_small_files]
                )
            transaction.set_mark(
                f"{table.name}.compacted_parts", len(transaction.tables[table.name])
            )
        result = CompactionResult(
            table.name,
            row_count,
            warehouse.read(table).count(),
            len(file_sizes),
            len(warehouse.files(table)),
        )
        step.count(result.rows_before, result.rows_after)
        step.details = {
            "files_before": result.files_before,
            "files_after": result.files_after,
        }
    logger.info("compacted %s", result)
    return result
