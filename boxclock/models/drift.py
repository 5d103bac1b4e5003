"""Project the fleet's distribution across ports, assuming containers keep following the booked flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from boxclock.operators.rows import union_by_name
from boxclock.schema import UNKNOWN
from boxclock.sources.folders import materialize


def get_fleet_positions(facts: DataFrame, ports: DataFrame) -> DataFrame:
    """Return the number of containers last seen at each port and their share of all located containers."""
    port_counts = (
        facts.filter(f"'{UNKNOWN}' NOT IN (container_no, port_code)")
        .groupBy("container_no")
        .agg(expr("max_by(port_code, struct(event_ts, event_id)) AS port_code"))
        .groupBy("port_code")
        .agg(expr("count(*) AS containers"))
    )
    share = try_divide("containers", F.sum("containers").over(Window.partitionBy()))
    return (
        ports.select("port_code")
        .join(port_counts, "port_code", "left")
        .withColumn("start_share", share)
        .fillna(0)
    )


def lanes(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Build the transition matrix: the ``fraction`` of each port's containers moved to each destination per trip.

    Every port has a self-loop, whose fraction is 1 if the port has no outbound bookings.
    """
    flows = (
        shipments.groupBy("origin_port", "destination_port")
        .agg(expr("count(*) AS bookings"))
        .join(ports.selectExpr("port_code AS origin_port"), "origin_port")
        .join(ports.selectExpr("port_code AS destination_port"), "destination_port")
    )
    self_loops = ports.selectExpr(
        "port_code AS origin_port", "port_code AS destination_port", "0 AS bookings"
    )
    fraction = try_divide(
        "bookings", F.sum("bookings").over(Window.partitionBy("origin_port"))
    )
    return union_by_name(flows, self_loops).select(
        "origin_port",
        "destination_port",
        coalesce(fraction, lit(1.0)).alias("fraction"),
    )


def project_drift(
    positions: DataFrame, port_lanes: DataFrame, trips: int = 20
) -> DataFrame:
    """Add ``final_share``: each port's share of the fleet after applying the transition matrix ``trips`` times.

    Uses exponentiation by squaring, so the number of joins is logarithmic in ``trips``.
    """
    positions = materialize(positions)
    transitions = materialize(port_lanes)
    shares = positions.selectExpr(
        "'' AS origin_port", "port_code AS destination_port", "start_share AS fraction"
    )
    for bit in range(trips.bit_length()):
        transitions = (
            materialize(_compose_transitions(transitions, transitions))
            if bit
            else transitions
        )
        if trips >> bit & 1:
            shares = _compose_transitions(shares, transitions)
    return positions.join(
        shares.selectExpr("destination_port AS port_code", "fraction AS final_share"),
        "port_code",
    )


def _compose_transitions(first: DataFrame, second: DataFrame) -> DataFrame:
    next_hop = second.selectExpr(
        "origin_port AS via", "destination_port", "fraction AS onward"
    )
    joined = first.withColumnRenamed("destination_port", "via").join(next_hop, "via")
    return joined.groupBy("origin_port", "destination_port").agg(
        expr("sum(fraction * onward) AS fraction")
    )
