"""Report entry points. Each takes a SparkSession and the path of a warehouse or raw table directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from boxclock.layers.catalog import open_layers
from boxclock.layers.charges import calculate_charges
from boxclock.layers.cycles import validate_cycles, number_cycles
from boxclock.layers.facts import filter_known_containers
from boxclock.layers.reference import stage_reference
from boxclock.operators.rows import union_by_name
from boxclock.reports import fleet, stays
from boxclock.schema import CHARGE_LEDGER, REFERENCE_TABLES
from boxclock.sources.raw import get_oldest_snapshot, read_run_log
from boxclock.sources.warehouse import Warehouse

# Feed and loads


# Cycles and charges


def booking_cycles(spark: SparkSession, path: str) -> DataFrame:
    """Return one import cycle per container and booking, checked for event order and numbered if valid."""
    layers = open_layers(spark, path, "port", "customer")
    return union_by_name(
        layers.numbered_cycles, layers.cycles.filter("issue IS NOT NULL")
    ).select(
        "container_no",
        "booking_ref",
        "disc_ts",
        "gtot_ts",
        "gtin_ts",
        "issue",
        "cycle_no",
        "container_type",
        "owner_type",
        "customer_id",
        "port_code",
    )


def charges_as_of_date(
    spark: SparkSession, path: str, as_of: date = date(2026, 5, 31)
) -> DataFrame:
    """Calculate charges with open periods accrued through ``as_of``. Later events still close their periods."""
    layers = open_layers(spark, path)
    return calculate_charges(
        number_cycles(validate_cycles(layers.trips, as_of)), layers.price_bands
    ).selectExpr(
        "container_no",
        "cycle_no",
        "charge_type",
        "booking_ref",
        "start_date",
        "charge_days",
        "is_open",
        "charge_usd",
        "charge_days < 1 AS below_one_day",
        "as_of_date",
    )


# Exposure


# Customers


# Billing


def charge_ledger(spark: SparkSession, path: str, first_run: int = 0) -> DataFrame:
    """Return each run's changes to the charges from ``first_run`` onward, for a warehouse that keeps a ledger."""
    return Warehouse(spark, path).read(CHARGE_LEDGER).filter(col("run_no") >= first_run)


# Dwell times


def charge_profile(spark: SparkSession, path: str) -> DataFrame:
    """Summarize demurrage and detention: total and open cycle counts, amounts and durations."""
    return stays.profile_charges(open_layers(spark, path).charges)


def median_days_pivot(spark: SparkSession, path: str) -> DataFrame:
    """Return exact median dwell times by port, pivoted by container type."""
    return stays.median_days(open_layers(spark, path, "port").charges)


def approx_stay_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Estimate p50, p90 and p99 of terminal dwell times and return times by port."""
    return stays.approx_percentiles(open_layers(spark, path, "port").charges)


def return_time_curve(spark: SparkSession, path: str) -> DataFrame:
    """Return the share of containers still held after each number of days, to help set free time."""
    return stays.survival_curve(open_layers(spark, path).charges)


# Fleet


def container_event_history(spark: SparkSession, path: str) -> DataFrame:
    """Return events for containers whose type or owner changed, joined to the version valid at the time."""
    layers = open_layers(spark, path)
    return fleet.event_history(
        layers.staged_events, layers.versions, layers.salting(layers.staged_events)
    )


def container_idle_time(spark: SparkSession, path: str) -> DataFrame:
    """Summarize the idle time of empty containers between gate-in and their next load."""
    layers = open_layers(spark, path, "port")
    moves = filter_known_containers(layers.facts).select(
        "container_no", "event_ts", "event_id", "event_type", "port_code"
    )
    return fleet.idle_time(layers.rereadable(moves))


def port_daily_stock(spark: SparkSession, path: str) -> DataFrame:
    """For each port and day, the full containers in the terminal and those out with customers."""
    return fleet.daily_stock(open_layers(spark, path, "port").cycles)


def voyage_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Reconcile each voyage's bookings with its load and discharge events."""
    layers = open_layers(spark, path)
    return fleet.reconcile_voyages(
        layers.staged_events, layers.reference("shipment"), layers.reference("voyage")
    )


def approx_active_containers(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct containers and bookings by port and month, with totals."""
    return fleet.approx_activity(
        filter_known_containers(open_layers(spark, path, "port").facts)
    )
