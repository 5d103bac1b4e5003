"""Stage master data: clean, cast and deduplicate it to one valid row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from boxclock.functions.text import clean_code, clean_text, parse_as_type
from boxclock.schema import UNKNOWN, ReferenceTable


def _cast_columns(raw: DataFrame, table: ReferenceTable) -> DataFrame:
    def cast_column(name: str, sql_type: str) -> Column:
        if sql_type != "string":
            return parse_as_type(name, sql_type)
        return clean_text(name) if name in table.free_text else clean_code(name)

    return raw.withColumns(
        {name: cast_column(name, sql_type) for name, sql_type in table.columns.items()}
    )


def _first_invalid_column_sql(table: ReferenceTable) -> str:
    """Build SQL that names a typed row's first invalid column, or is null if valid. The key UNKNOWN is reserved."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'"
        for name in table.columns
        if name not in table.optional
    )
    return f"CASE WHEN {table.key[0]} = '{UNKNOWN}' THEN '{table.key[0]}' {null_checks} END"


def stage_reference(raw: DataFrame, table: ReferenceTable) -> DataFrame:
    """Return the latest valid row per key, breaking ties within a snapshot by the greatest attribute values."""
    # Filtering inside the aggregate parses each value once; a filter before it would be pushed down and parse again.
    record_sql = f"struct(loaded_at, {', '.join(table.attributes)})"
    latest = expr(
        f"max({record_sql}) FILTER (WHERE {_first_invalid_column_sql(table)} IS NULL) AS latest"
    )
    return (
        _cast_columns(raw, table)
        .groupBy(*table.key)
        .agg(latest)
        .filter("latest IS NOT NULL")
        .select(*table.key, "latest.*")
    )


def get_invalid_rows(raw: DataFrame, table: ReferenceTable) -> DataFrame:
    """Return the rows that fail validation, with their raw values and the first invalid column."""
    original = expr(
        "map({})".format(", ".join(f"'{name}', {name}" for name in table.columns))
    )
    return (
        _cast_columns(raw.withColumn("original", original), table)
        .selectExpr(
            "*",
            f"'raw_{table.name}' AS table_name",
            f"{_first_invalid_column_sql(table)} AS bad_column",
        )
        .filter("bad_column IS NOT NULL")
        .select("table_name", "bad_column", "original", "source_file", "loaded_at")
    )


def find_duplicate_keys(raw: DataFrame, table: ReferenceTable) -> DataFrame:
    """Return the keys that have more than one valid row in a snapshot."""
    valid_rows = _cast_columns(raw, table).filter(
        f"{_first_invalid_column_sql(table)} IS NULL"
    )
    return valid_rows.groupBy("loaded_at", *table.key).count().filter("count > 1")
