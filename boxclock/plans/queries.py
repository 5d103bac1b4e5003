"""Run each load step in isolation, from a folder of raw tables into a scratch warehouse, and return its output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boxclock import schema
from boxclock.layers.catalog import ALL_LOOKUPS, Layers
from boxclock.layers.staging import restore_raw_fields
from boxclock.operators.lookups import Salting, join_sparse_matches, lookup
from boxclock.operators.rows import constant_rows, union_by_name
from boxclock.plans.dimensions import (
    DIMENSIONS,
    load_dimensions,
    replay_container_changes,
    replay_member_snapshots,
    surrogate_key,
)
from boxclock.plans.facts import (
    apply_corrections,
    load_charges,
    load_facts,
    repair_facts,
)
from boxclock.plans.runs import load_event_fact, prepare_event_fact, run_transform
from boxclock.plans.staging import ReferenceCounts, load_events, load_reference_data
from boxclock.quality.checks import get_latest_run
from boxclock.quality.queries import CHECK_TIME
from boxclock.session import run_concurrently
from boxclock.sources.raw import RawFolder
from boxclock.sources.warehouse import Warehouse

# Default arrival-time cutoffs for splitting a feed into incremental batches.
ARRIVAL_CUTOFFS = (datetime(2026, 3, 1), datetime(2026, 6, 2))


def create_scratch_warehouse(
    spark: SparkSession, path: str, lookups: Sequence[str] = ALL_LOOKUPS
) -> tuple[Warehouse, Layers]:
    """Create an empty scratch warehouse and its layers, backed by the raw tables at ``path``."""
    warehouse = Warehouse.temporary(spark)
    return warehouse, Layers(RawFolder(spark, path), warehouse, lookups)


def warehouse_transform_run(
    spark: SparkSession, path: str, now: datetime = CHECK_TIME
) -> DataFrame:
    """Run all six steps and return their audit rows."""
    warehouse = Warehouse.temporary(spark)
    run_transform(warehouse, RawFolder(spark, path), now)
    steps = warehouse.log.read().filter(col("step_name") != schema.TRANSFORM_STEP)
    return steps.selectExpr(
        "int(run_id - 1) AS step_no",
        "step_name",
        "rows_read",
        "rows_inserted",
        "rows_rejected",
        "status",
    )


# Staging


def reference_staging_load(spark: SparkSession, path: str) -> DataFrame:
    """Stage the eight reference tables and return each table's row counts by outcome."""
    counts = load_reference_data(Warehouse.temporary(spark), RawFolder(spark, path))
    return constant_rows(
        spark,
        dict.fromkeys(ReferenceCounts._fields, "bigint") | {"table_name": "string"},
        counts,
    )


def event_staging_load(spark: SparkSession, path: str) -> DataFrame:
    """Stage all raw events as one batch and return the accepted rows."""
    warehouse = Warehouse.temporary(spark)
    load_events(warehouse, RawFolder(spark, path))
    return warehouse.read(schema.STAGED_EVENTS).selectExpr(
        "event_id", "* EXCEPT (event_id, run_id)"
    )


def rejected_events(spark: SparkSession, path: str) -> DataFrame:
    """Stage all raw events as one batch and return the rejected rows with their raw values and reject reason."""
    warehouse = Warehouse.temporary(spark)
    load_events(warehouse, RawFolder(spark, path))
    return restore_raw_fields(warehouse.read(schema.REJECTED_EVENTS)).drop("loaded_at")


def event_staging_incremental(
    spark: SparkSession, path: str, cutoffs: Sequence[datetime] = ARRIVAL_CUTOFFS
) -> DataFrame:
    """Stage the feed in batches, rerun once with no new data, and return each raw row's batch and outcome."""
    warehouse = Warehouse.temporary(spark)
    raw = RawFolder(spark, path)
    for source in (*map(raw.before, cutoffs), raw, raw):
        load_events(warehouse, source)
    return Layers(raw, warehouse).verdicts.selectExpr(
        "raw_id",
        "int(run_id) AS batch_no",
        "event_id",
        "coalesce(reject_reason, 'staged') AS outcome",
    )


# Dimensions


def dimension_load(spark: SparkSession, path: str) -> DataFrame:
    """Load all dimensions twice and return their row counts and the number of rows changed by the rerun."""
    warehouse, layers = create_scratch_warehouse(spark, path)
    load_dimensions(warehouse, layers)
    rerun_changes = load_dimensions(warehouse, layers)
    return union_by_name(
        *(
            warehouse.read(table).selectExpr(
                f"'{name}' AS dimension",
                "count(*) AS row_count",
                f"{'count(valid_to)' if 'valid_to' in table.columns else '0L'} AS closed_rows",
                f"count_if({surrogate_key(table)} = {schema.UNKNOWN_KEY}) AS unknown_members",
                f"{rerun_changes[name].rows_written}L AS changed_on_rerun",
            )
            for name, table in DIMENSIONS.items()
        )
    )


def date_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Load the date dimension, covering every fact date."""
    warehouse, layers = create_scratch_warehouse(spark, path)
    load_dimensions(warehouse, layers, ["date"])
    return layers.calendar


def container_history_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the container dimension with its full history of type and owner."""
    warehouse, layers = create_scratch_warehouse(spark, path)
    load_dimensions(warehouse, layers, ["container"])
    return layers.versions.select(
        "container_no",
        "valid_from",
        "container_type",
        "owner_type",
        "valid_to",
        "is_current",
    )


def container_history_incremental(spark: SparkSession, path: str) -> DataFrame:
    """Build the container history one change file at a time, recording which file created each version."""
    warehouse, layers = create_scratch_warehouse(spark, path)
    replay_container_changes(warehouse, layers.raw)
    return layers.versions.filter(col("container_sk") != schema.UNKNOWN_KEY).select(
        "container_no",
        "valid_from",
        "version_no",
        "container_type",
        "owner_type",
        "valid_to",
        "is_current",
        "applied_at",
    )


def type1_dimension_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Merge the port, customer and vessel snapshots in order and return all members with their update counts."""
    warehouse, layers = create_scratch_warehouse(spark, path)

    def load_members(name: str) -> DataFrame:
        replay_member_snapshots(warehouse, layers.raw, name)
        key_column, name_column, detail_column = schema.REFERENCE_TABLES[name].columns
        return layers.dimension(name).selectExpr(
            f"'{name}' AS dimension",
            f"{key_column} AS business_key",
            f"{surrogate_key(DIMENSIONS[name])} AS surrogate_key",
            f"{name_column} AS member_name",
            f"{detail_column} AS detail",
            "updated_at",
            "updates",
        )

    return union_by_name(
        *run_concurrently(
            spark, (partial(load_members, name) for name in schema.UNKNOWN_MEMBERS)
        )
    )


def tariff_dimension_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Merge the tariff snapshots in order and return the final tiers with their update counts."""
    warehouse, layers = create_scratch_warehouse(spark, path)
    replay_member_snapshots(warehouse, layers.raw, "tariff_tier")
    return layers.dimension("tariff_tier").drop("tariff_tier_sk")


# Facts


def event_fact_load(spark: SparkSession, path: str) -> DataFrame:
    """Load the event fact table: each staged event with its container version, port, customer and vessel."""
    warehouse, layers = create_scratch_warehouse(spark, path)
    load_event_fact(warehouse, layers)
    return layers.facts.select(*schema.FACT_COLUMNS)


def event_fact_incremental(
    spark: SparkSession, path: str, cutoffs: Sequence[datetime] = ARRIVAL_CUTOFFS
) -> DataFrame:
    """Load the fact table incrementally by arrival time, rerun once with no new data, and return per-run metrics."""
    warehouse, layers = create_scratch_warehouse(spark, path)
    prepare_event_fact(warehouse, layers)
    metrics_schema = {
        "run_no": "int",
        "rows_read": "bigint",
        "rows_inserted": "bigint",
        "late_rows": "bigint",
        "watermark_ts": "timestamp_ntz",
    }
    is_unresolved = (
        f"'{schema.UNKNOWN}' IN (container_no, port_code, customer_id, vessel_id)"
    )
    run_metrics, fact_counts = [], []
    for run_no, cutoff in enumerate((*cutoffs, None, None), start=1):
        run_metrics.append(
            (run_no, *load_facts(warehouse, layers, arrived_before=cutoff))
        )
        fact_counts.append(
            layers.facts.selectExpr(
                f"{run_no} AS run_no",
                "count(*) AS fact_rows",
                f"count_if({is_unresolved}) AS unresolved_rows",
            )
        )
    return constant_rows(spark, metrics_schema, run_metrics).join(
        union_by_name(*fact_counts), "run_no"
    )


def event_fact_correction_merge(spark: SparkSession, path: str) -> DataFrame:
    """Load the fact table, apply re-sent events as corrections, and return every fact with its merge action."""
    warehouse, layers = create_scratch_warehouse(spark, path)
    load_event_fact(warehouse, layers)
    step = apply_corrections(warehouse, layers)
    action = f"CASE WHEN run_id <> {step.run_id} THEN 'unchanged' WHEN updates = 0 THEN 'inserted' ELSE 'updated' END"
    merged = layers.facts.selectExpr(*schema.FACT_COLUMNS, f"{action} AS merge_action")
    return merged.drop("container_type", "owner_type")


def late_master_data_repair(spark: SparkSession, path: str) -> DataFrame:
    """Load the fact table against the oldest master data, refresh the master data, and return the facts after repair."""
    warehouse, layers = create_scratch_warehouse(spark, path)
    load_event_fact(
        warehouse,
        Layers(RawFolder(spark, path, oldest_only=schema.REFERENCE_TABLES), warehouse),
    )
    prepare_event_fact(warehouse, layers)
    repair_facts(warehouse, layers)
    repairs = warehouse.read(schema.FACT_REPAIRS).drop("run_id")
    return join_sparse_matches(
        layers.facts.select(*schema.FACT_COLUMNS), repairs, ["event_id"]
    ).fillna(False)


def charge_fact_load(
    spark: SparkSession, path: str, as_of: date | None = None
) -> DataFrame:
    """Price every container cycle, with open exposure up to the as-of date, and return the stored charges."""
    warehouse, layers = create_scratch_warehouse(spark, path, ["port", "customer"])
    load_charges(warehouse, layers, as_of)
    return layers.numbered_charges


def charge_dimension_keys(spark: SparkSession, path: str) -> DataFrame:
    """Load the charges and their dimensions, then join each charge to its four dimensions by surrogate key."""
    warehouse, layers = create_scratch_warehouse(spark, path, ["port", "customer"])
    load_dimensions(
        warehouse, layers, [name for name in DIMENSIONS if name != "vessel"]
    )
    load_charges(warehouse, layers)
    attributes = {
        "container": (
            "valid_from",
            "valid_to",
            "container_type AS version_type",
            "owner_type",
        ),
        "customer": ("customer_id",),
        "port": ("port_code",),
        "date": ("full_date",),
    }
    join_keys = [surrogate_key(DIMENSIONS[name]) for name in attributes]
    charges = warehouse.read(schema.CHARGE_FACT).select(
        *schema.CHARGE_FACT.key, "charge_usd", *join_keys
    )
    salting = Salting(charges, "struct(container_no, cycle_no)", join_keys)
    for key, (name, columns) in zip(join_keys, attributes.items()):
        charges = lookup(
            charges,
            warehouse.read(DIMENSIONS[name]).selectExpr(key, *columns),
            key,
            salting=salting,
        )
    return charges


# Quality


# Marts
