"""Fleet reports on container inventory and movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from boxclock.functions.dates import count_time_boundaries, year_month
from boxclock.functions.numbers import rounded_ratio
from boxclock.operators.levels import compute_daily_running_totals
from boxclock.operators.lookups import Salting, lookup_as_of
from boxclock.operators.ordering import with_row_number, with_next_row
from boxclock.operators.rows import group_with_total, union_by_name
from boxclock.sources.folders import materialize

_MINUTES_PER_DAY = 1440

# 2**13 registers per HyperLogLog sketch give a standard error of about 1.2%.
_SKETCH_BITS = 13


def event_history(
    events: DataFrame, versions: DataFrame, salting: Salting
) -> DataFrame:
    """Return numbered events for containers whose type or owner changed, joined to the version valid at the time."""
    changed_versions = versions.filter("version_no > 1 OR NOT is_current")
    detail_columns = (
        "event_type",
        "event_ts",
        "container_type",
        "owner_type",
        "valid_from",
        "valid_to",
    )
    moves = lookup_as_of(
        events,
        changed_versions,
        "container_no",
        "to_date(event_ts)",
        how="inner",
        salting=salting,
    )
    materialized_moves = materialize(
        moves.select("event_id", "container_no", *detail_columns)
    )
    numbered_moves = with_row_number(
        materialized_moves, "container_no", ["event_ts", "event_id"], "event_no"
    )
    return numbered_moves.select(
        "event_id", "container_no", "event_no", *detail_columns
    )


def idle_time(facts: DataFrame) -> DataFrame:
    """Summarize idle time between an empty return and a load that directly follows it, by port and overall."""
    moves = facts.selectExpr(
        "container_no",
        "event_ts",
        "event_id",
        "event_type = 'LOAD' AS is_load",
        "IF(event_type = 'GTIN', port_code, NULL) AS return_port",
    )
    idle_minutes = count_time_boundaries("minute", "event_ts", "next_row.event_ts")
    idle_periods = (
        with_next_row(
            moves, "container_no", ["event_ts", "event_id"], carried=["is_load"]
        )
        .filter("return_port IS NOT NULL AND next_row.is_load")
        .select(col("return_port").alias("port_code"), idle_minutes.alias("minutes"))
    )
    return group_with_total(
        idle_periods,
        "port_code",
        "ALL",
        count("minutes").alias("idle_periods"),
        rounded_ratio(
            "sum(minutes)", f"{_MINUTES_PER_DAY} * count(minutes)", 10, 2
        ).alias("avg_idle_days"),
        rounded_ratio("max(minutes)", str(_MINUTES_PER_DAY), 10, 2).alias(
            "max_idle_days"
        ),
    )


def daily_stock(cycles: DataFrame) -> DataFrame:
    """Per port and day up to the as-of date: its moves, and the containers in the terminal or with customers."""
    move_timestamps = {
        "discharged": "disc_ts",
        "gated_out": "gtot_ts",
        "returned": "gtin_ts",
    }
    stack_args = ", ".join(
        f"'{move}', to_date({ts_column})" for move, ts_column in move_timestamps.items()
    )
    daily_counts = (
        cycles.filter("issue IS NULL")
        .selectExpr(
            "port_code",
            "as_of_date",
            f"stack({len(move_timestamps)}, {stack_args}) AS (move, stock_date)",
        )
        .filter("stock_date IS NOT NULL")
        .groupBy("port_code", "stock_date", "as_of_date")
        .agg(
            *(expr(f"count_if(move = '{move}') AS {move}") for move in move_timestamps)
        )
    )
    stock_deltas = {
        "in_terminal": "discharged - gated_out",
        "with_customer": "gated_out - returned",
    }
    return compute_daily_running_totals(
        daily_counts,
        ["port_code"],
        "stock_date",
        stock_deltas,
        through=col("as_of_date"),
    ).selectExpr(
        "port_code",
        "stock_date",
        *(f"IF(is_change_day, {move}, 0) AS {move}" for move in move_timestamps),
        *stock_deltas,
    )


def reconcile_voyages(
    events: DataFrame, shipments: DataFrame, voyages: DataFrame
) -> DataFrame:
    """Count each voyage's bookings by stage (booked, loaded, discharged) and the mismatches between stages."""
    booking_events = union_by_name(
        events.filter("event_type IN ('LOAD', 'DISC')").select(
            "voyage_no", "booking_ref", "event_type"
        ),
        shipments.selectExpr("voyage_no", "booking_ref", "'BOOK' AS event_type"),
    )
    count_conditions = {
        "booked": "is_booked",
        "loaded": "is_loaded",
        "discharged": "is_discharged",
        "booked_not_loaded": "is_booked AND NOT is_loaded",
        "loaded_not_booked": "is_loaded AND NOT is_booked",
        "loaded_not_discharged": "is_loaded AND NOT is_discharged",
    }
    return (
        booking_events.filter("voyage_no IS NOT NULL AND booking_ref IS NOT NULL")
        .groupBy("voyage_no", "booking_ref")
        .agg(
            expr("bool_or(event_type = 'BOOK') AS is_booked"),
            expr("bool_or(event_type = 'LOAD') AS is_loaded"),
            expr("bool_or(event_type = 'DISC') AS is_discharged"),
        )
        .groupBy("voyage_no")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .join(voyages, "voyage_no")
        .select("voyage_no", "vessel_id", "arrival_ts", *count_conditions)
    )


def approx_activity(facts: DataFrame) -> DataFrame:
    """Estimate distinct containers and bookings by port and month, with subtotals and a grand total (null keys).

    Totals merge the per-group HyperLogLog sketches, so facts are read once and nothing is double-counted.
    """
    distinct_columns = {
        "approx_containers": "container_no",
        "approx_bookings": "booking_ref",
    }
    sketches = facts.groupBy(
        "port_code", year_month("event_ts").alias("year_month")
    ).agg(
        expr("count(*) AS events"),
        *(
            hll_sketch_agg(column, _SKETCH_BITS).alias(name)
            for name, column in distinct_columns.items()
        ),
    )
    return sketches.cube("port_code", "year_month").agg(
        F.sum("events").alias("events"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in distinct_columns
        ),
    )
