"""Reconcile row counts across layers and check the key constraints that Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, expr, lead, lit, to_date

from boxclock.functions.dates import parse_file_date
from boxclock.layers.catalog import Layers
from boxclock.layers.charges import TARIFF_KEY, build_charge_periods
from boxclock.layers.dimensions import CALENDAR_END, CALENDAR_START
from boxclock.operators.lookups import Salting, lookup
from boxclock.operators.rows import combine_summaries, union_by_name
from boxclock.schema import REFERENCE_TABLES, UNKNOWN


def check_history_integrity(versions: DataFrame) -> DataFrame:
    """Return one row of SCD Type 2 version counts; the last three are 0 for a valid container history."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("container_no").orderBy("valid_from")
    )
    container_stats = (
        versions.withColumn("next_from", next_valid_from)
        .groupBy("container_no")
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(is_current) AS current"),
            expr("count_if(valid_to <= valid_from) AS empty"),
            expr(
                "count_if(next_from IS NOT NULL AND NOT valid_to <=> next_from) AS disjoint"
            ),
        )
    )
    return container_stats.selectExpr(
        "coalesce(sum(versions), 0) AS all_versions",
        "coalesce(sum(current), 0) AS current_versions",
        "coalesce(sum(versions - current), 0) AS closed_versions",
        "count_if(versions > 1) AS multi_version_containers",
        "count_if(current > 1) AS multi_current_containers",
        "coalesce(sum(empty), 0) AS empty_spans",
        "coalesce(sum(disjoint), 0) AS gaps_or_overlaps",
    )


def reconcile_facts(
    staged_events: DataFrame, facts: DataFrame, unstaged_facts: DataFrame
) -> DataFrame:
    """Count events lost between staging and the fact table, failed lookups by dimension, and late arrivals.

    Returns one row. ``unstaged_facts`` holds the facts that are expected to have no staged event.
    """
    dimension_keys = {
        "container": "container_no",
        "port": "port_code",
        "customer": "customer_id",
        "vessel": "vessel_id",
    }
    fact_counts = facts.agg(
        expr("count(*) AS fact_rows"),
        *(
            expr(f"count_if({column} = '{UNKNOWN}') AS unknown_{name}")
            for name, column in dimension_keys.items()
        ),
        count_if(to_date("event_ts") < parse_file_date("source_file")).alias(
            "late_events"
        ),
    )
    source_counts = (
        staged_events.selectExpr("count(*) AS staged_events"),
        unstaged_facts.selectExpr("count(*) AS unstaged"),
    )
    return combine_summaries(*source_counts, fact_counts).selectExpr(
        "staged_events",
        "fact_rows",
        "staged_events + unstaged - fact_rows AS rows_lost",
        "* EXCEPT (staged_events, unstaged, fact_rows)",
    )


def count_layer_rows(layers: Layers) -> DataFrame:
    """Return labeled row counts for every layer, plus the count of raw events neither staged nor rejected."""
    tables = {
        "raw.container_event": layers.raw.events(),
        **{f"raw.{name}": layers.raw.reference(name) for name in REFERENCE_TABLES},
        "etl.file_manifest": layers.raw.events().select("source_file").distinct(),
        "stg.container_event": layers.staged_events,
        "stg.rejected_event": layers.rejected_events,
        "dw.dim_container": layers.versions,
        "dw.fact_container_event": layers.facts,
        "dw.fact_dd_charge": layers.charges,
    }
    return (
        combine_summaries(
            *(df.selectExpr(f"count(*) AS `{label}`") for label, df in tables.items())
        )
        .selectExpr(
            "*",
            "`raw.container_event` - `stg.container_event` - `stg.rejected_event` AS `raw minus (stg + rejected)`",
        )
        .unpivot([], None, "label", "row_count")
    )


def check_key_integrity(layers: Layers) -> DataFrame:
    """Return the number of rows checked and violations found for each primary or foreign key constraint."""
    port_keys, customer_keys, vessel_keys = (
        layers.dimension(name).select(*REFERENCE_TABLES[name].key)
        for name in ("port", "customer", "vessel")
    )
    version_keys = layers.versions.select("container_no", "valid_from")
    container_keys = layers.versions.select("container_no")
    facts = layers.facts
    charges = layers.numbered_charges
    calendar_violations_sql = f"count_if(to_date(event_ts) NOT BETWEEN '{CALENDAR_START}' AND '{CALENDAR_END}')"

    def check_foreign_key(child: str, parent: str) -> DataFrame:
        parent_keys = layers.reference(parent).select(*REFERENCE_TABLES[parent].key)
        return _count_orphans(
            f"{child.removeprefix('container_')}_{parent}",
            layers.reference(child),
            parent_keys,
        )

    return union_by_name(
        _count_violations(
            facts,
            "count(*)",
            fact_key="count(*) - count(DISTINCT event_id)",
            fact_calendar=calendar_violations_sql,
        ),
        _count_violations(
            charges,
            "count(*)",
            charge_key="count(*) - count(DISTINCT container_no, cycle_no, charge_type)",
        ),
        _count_orphans(
            "fact_members", facts, version_keys, customer_keys, vessel_keys, port_keys
        ),
        _count_orphans(
            "charge_members", charges, container_keys, customer_keys, port_keys
        ),
        _count_orphans(
            "clock_tariff",
            build_charge_periods(layers.cycles),
            layers.dimension("tariff_tier").select(*TARIFF_KEY),
        ),
        *(
            check_foreign_key("shipment", parent)
            for parent in ("customer", "container", "voyage")
        ),
        check_foreign_key("voyage", "vessel"),
        check_foreign_key("container_change", "container"),
    )


def _count_orphans(
    check_name: str, rows: DataFrame, *parent_keys: DataFrame
) -> DataFrame:
    """Count the rows with no match in at least one parent. Each parent must contain only its key columns.

    Rows are pre-aggregated by key combination before the joins, reducing a hot key to a single row.
    With several parents a hot key can still appear in many combinations, so the joins are salted.
    """
    join_keys = [name for parent in parent_keys for name in parent.columns]
    key_counts = rows.groupBy(*join_keys).agg(
        expr("count(*) AS n_rows"), expr("false AS is_orphan")
    )
    salting = (
        Salting(rows, f"struct({', '.join(join_keys)})", join_keys)
        if len(parent_keys) > 1
        else None
    )
    for parent in parent_keys:
        joined = lookup(
            key_counts,
            parent.distinct().withColumn("is_listed", lit(True)),
            parent.columns,
            salting=salting,
        )
        key_counts = joined.withColumn(
            "is_orphan", expr("is_orphan OR is_listed IS NULL")
        ).drop("is_listed")
    return _count_violations(
        key_counts,
        "coalesce(sum(n_rows), 0)",
        **{check_name: "coalesce(sum(IF(is_orphan, n_rows, 0)), 0)"},
    )


def _count_violations(
    rows: DataFrame, rows_checked_sql: str, **checks: str
) -> DataFrame:
    """Evaluate the checks' SQL aggregates in a single pass and return one row per check."""
    map_args = ", ".join(f"'{name}', {sql}" for name, sql in checks.items())
    return (
        rows.selectExpr(
            f"{rows_checked_sql} AS rows_checked", f"map({map_args}) AS counts"
        )
        .selectExpr("rows_checked", "explode(counts) AS (check_name, violations)")
        .select("check_name", "rows_checked", "violations")
    )
