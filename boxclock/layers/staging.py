"""Stage events: clean and cast them, and reject invalid and duplicate rows with a reason.

Duplicates are ranked before validation: if the first occurrence of an event in a batch is
invalid, a later valid occurrence in that batch is still a duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from boxclock.functions.text import clean_code, parse_as_type
from boxclock.operators.lookups import (
    join_sparse_matches,
    lookup,
    lookup_counted,
    prefilter_by_keys,
)
from boxclock.operators.rows import first_per_key, union_by_name
from boxclock.schema import EVENT_FIELDS, EVENT_TYPES, RAW_EVENTS

MISSING_KEY = "missing key"
INVALID_TIMESTAMP = "invalid timestamp"
INVALID_EVENT_TYPE = "invalid event type"
DUPLICATE_IN_BATCH = "duplicate in batch"
DUPLICATE_OF_LOADED = "duplicate of loaded event"

_VALIDATION_ERROR_SQL = f"""
    CASE WHEN event_id IS NULL OR container_no IS NULL THEN '{MISSING_KEY}'
         WHEN event_ts IS NULL THEN '{INVALID_TIMESTAMP}'
         WHEN (event_type IN {EVENT_TYPES}) IS NOT TRUE THEN '{INVALID_EVENT_TYPE}' END"""


def clean_events(raw: DataFrame) -> DataFrame:
    """Trim and upper-case the codes and parse the timestamp, replacing the original columns."""
    cleaned_codes = {
        name: clean_code(name) for name in EVENT_FIELDS if name != "event_ts"
    }
    return raw.withColumns(
        {**cleaned_codes, "event_ts": parse_as_type("event_ts", "timestamp_ntz")}
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Return the events in a batch that `judge_events` would accept. Needs only one shuffle, as rejects are dropped."""
    return first_per_key(clean_events(raw), "event_id", "raw_id").filter(
        f"{_VALIDATION_ERROR_SQL} IS NULL"
    )


def judge_events(
    raw: DataFrame, *, seen: DataFrame | None = None, staged: DataFrame | None = None
) -> DataFrame:
    """Clean and validate every row of a batch, adding ``reject_reason`` and, for rejects, the ``original`` values.

    ``seen`` holds the event ids already processed in the same batch, whether accepted or rejected.
    ``staged`` holds those accepted in earlier batches. Duplicates are counted with an aggregate rather
    than a window, so the rows of a hot key never all land in one task. For a large
    batch, only the ids and the potentially duplicate rows are shuffled.
    """
    keyed = raw.withColumn("clean_id", clean_code("event_id"))
    ids = keyed.filter("clean_id IS NOT NULL").selectExpr(
        "clean_id", "raw_id", "false AS seen", "false AS staged"
    )
    processed_ids = [
        prefilter_by_keys(
            df.selectExpr("event_id AS clean_id", f"true AS {flag}"), ids, ["clean_id"]
        )
        for flag, df in (("seen", seen), ("staged", staged))
        if df is not None
    ]
    duplicate_ids = (
        union_by_name(ids, *processed_ids)
        .groupBy("clean_id")
        .agg(
            expr("count(*) AS copies"),
            expr("min(raw_id) AS first_raw_id"),
            expr("bool_or(seen) AS seen"),
            expr("bool_or(staged) AS staged"),
        )
        .filter("copies > 1")
    )
    joined = join_sparse_matches(
        keyed,
        duplicate_ids,
        ["clean_id"],
        lookup_counted,
        count="copies",
        spread_by="raw_id",
    )
    return _with_reject_reason(joined, "seen OR raw_id > first_raw_id", "staged")


def judge_deliveries(
    raw: DataFrame, *, staged: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Validate like `judge_events`, treating each delivery (rows with the same ``loaded_at``) as a separate batch.

    ``raw`` may span several deliveries and may start partway through one. ``staged`` and ``rejected``
    are the rows already processed.
    """
    arrival_columns = ("event_id AS clean_id", "loaded_at", "raw_id")
    ids = (
        clean_events(raw)
        .filter("event_id IS NOT NULL")
        .selectExpr(*arrival_columns, f"{_VALIDATION_ERROR_SQL} IS NULL AS is_sound")
    )
    processed_ids = union_by_name(
        staged.selectExpr(*arrival_columns, "true AS is_sound"),
        rejected.selectExpr(*arrival_columns, "false AS is_sound"),
    )
    per_delivery = (
        union_by_name(ids, prefilter_by_keys(processed_ids, ids, ["clean_id"]))
        .filter("loaded_at IS NOT NULL")
        .groupBy("clean_id", "loaded_at")
        .agg(
            expr("count(*) AS copies"),
            expr("min(raw_id) AS first_raw_id"),
            expr("min_by(is_sound, raw_id) AS first_is_sound"),
        )
    )
    duplicate_ids = (
        per_delivery.groupBy("clean_id")
        .agg(
            expr("sum(copies) AS all_copies"),
            expr(
                "min_by(first_raw_id, IF(first_is_sound, loaded_at, NULL)) AS staged_raw_id"
            ),
        )
        .filter("all_copies > 1")
    )
    keyed = raw.withColumn("clean_id", clean_code("event_id"))
    duplicates_per_delivery = lookup(
        per_delivery, duplicate_ids, "clean_id", how="inner"
    )
    joined = join_sparse_matches(
        keyed,
        duplicates_per_delivery,
        ["clean_id", "loaded_at"],
        lookup_counted,
        count="copies",
        spread_by="raw_id",
    )
    return _with_reject_reason(
        joined, "raw_id > first_raw_id", "raw_id <> staged_raw_id"
    )


def restore_raw_fields(rejected: DataFrame) -> DataFrame:
    """Return the rejected rows with their original raw values."""
    return rejected.select(
        "raw_id", "original.*", "source_file", "loaded_at", "reject_reason"
    )


def extract_corrections(rejected: DataFrame) -> DataFrame:
    """Return cleaned re-sent events: for each event id, the latest valid row rejected as a duplicate."""
    duplicates = rejected.filter(
        col("reject_reason").isin(DUPLICATE_IN_BATCH, DUPLICATE_OF_LOADED)
    )
    latest = first_per_key(duplicates, "event_id", desc("raw_id"))
    return clean_events(restore_raw_fields(latest).drop("reject_reason"))


def _with_reject_reason(
    raw: DataFrame, batch_duplicate_sql: str, already_staged_sql: str
) -> DataFrame:
    reason_sql = f"""
        coalesce({_VALIDATION_ERROR_SQL}, CASE WHEN {batch_duplicate_sql} THEN '{DUPLICATE_IN_BATCH}'
                               WHEN {already_staged_sql} THEN '{DUPLICATE_OF_LOADED}' END)"""
    cleaned = clean_events(
        raw.withColumn("original", expr(f"struct({', '.join(EVENT_FIELDS)})"))
    )
    return cleaned.withColumn("reject_reason", expr(reason_sql)).selectExpr(
        *RAW_EVENTS.columns,
        "reject_reason",
        "IF(reject_reason IS NULL, NULL, original) AS original",
    )
