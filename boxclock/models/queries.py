"""Model entry points. Each takes a Spark session and the path to a warehouse or a folder of raw tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from boxclock.functions.dates import date_literal
from boxclock.layers.catalog import open_layers
from boxclock.models import clusters, drift, open_exposure, returns, stays


def late_return_prediction(
    spark: SparkSession, path: str, score_from: date = date(2026, 5, 1)
) -> DataFrame:
    """Predict, at gate-out, the probability that a container is returned after its free days."""
    return stays.predict_late_returns(
        open_layers(spark, path, "port", "customer").numbered_charges, score_from
    )


def terminal_stay_prediction(
    spark: SparkSession, path: str, score_from: date = date(2026, 5, 1)
) -> DataFrame:
    """Predict, at discharge, how many days a container will stay in the terminal."""
    return stays.predict_terminal_stays(
        open_layers(spark, path, "port", "customer").numbered_charges, score_from
    )


def customer_behaviour_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Cluster customers into four groups by container pickup and return behaviour."""
    return clusters.cluster_customers(
        clusters.build_customer_features(open_layers(spark, path, "customer").charges)
    )


def empty_return_forecast(
    spark: SparkSession, path: str, first_day: date = date(2026, 6, 1)
) -> DataFrame:
    """Forecast two weeks of empty container returns per port, alongside the actuals."""
    layers = open_layers(spark, path)
    return returns.forecast_returns(
        layers.staged_events, layers.reference("port"), first_day
    )


def fleet_drift_by_port(spark: SparkSession, path: str, trips: int = 20) -> DataFrame:
    """Return the fleet's distribution by port now and after ``trips`` more trips, to plan repositioning."""
    layers = open_layers(spark, path, "port")
    ports = layers.reference("port")
    return drift.project_drift(
        drift.get_fleet_positions(layers.facts, ports),
        drift.lanes(layers.reference("shipment"), ports),
        trips,
    )


def open_exposure_projection(spark: SparkSession, path: str) -> DataFrame:
    """Project the final cost of each open charge, distinguishing containers still out from lost gate scans."""
    layers = open_layers(spark, path, "port", "customer")
    return open_exposure.project_open_charges(
        layers.trips, layers.as_of, layers.price_bands
    )


def open_exposure_hindsight(
    spark: SparkSession, path: str, days_back: int = 60
) -> DataFrame:
    """Backtest the projection as of ``days_back`` days ago against the actual final charges."""
    layers = open_layers(spark, path, "port", "customer").resolved_once()
    as_of = layers.as_of and layers.as_of - timedelta(days=days_back)
    known_facts = layers.facts.filter(to_date("event_ts") <= date_literal(as_of))
    return open_exposure.backtest(
        known_facts, as_of, layers.priced_bands, layers.charges
    )
