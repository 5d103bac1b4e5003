"""Resolve staged events against the dimensions.

Unmatched events map to the unknown member, so no event is ever dropped. If a dimension is
persisted, and therefore has surrogate keys, the surrogate key is also added to the event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from boxclock.operators.lookups import (
    Salting,
    lookup,
    lookup_as_of,
    lookup_with_version,
)
from boxclock.schema import UNKNOWN, UNKNOWN_DATE, UNKNOWN_KEY

# A re-sent event updates its fact row only if one of these columns has changed.
CORRECTABLE_COLUMNS = (
    "event_ts",
    "event_type",
    "container_no",
    "valid_from",
    "port_code",
)

_CONTAINER_COLUMNS = ("container_no", "container_type", "owner_type")


def with_container_version(
    events: DataFrame, versions: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Add the container's type and owner as of the event date."""
    version_lookup = _build_version_lookup(versions)
    joined = lookup_as_of(
        events, version_lookup, "container_no", "to_date(event_ts)", salting=salting
    )
    return _fill_unknown_version(joined, version_lookup)


def with_port(events: DataFrame, ports: DataFrame) -> DataFrame:
    """Resolve the event's port code against the port dimension."""
    port_lookup = _select_lookup_columns(
        ports, "port_sk", "port_code", "port_code AS reported_port"
    )
    joined = lookup(
        events.withColumnRenamed("port_code", "reported_port"),
        port_lookup,
        "reported_port",
    )
    return _fill_unknown_member(
        joined.drop("reported_port"), port_lookup, "port_sk", "port_code"
    )


def with_customer(
    events: DataFrame,
    shipments: DataFrame,
    customers: DataFrame,
    salting: Salting | None = None,
) -> DataFrame:
    """Add the booking's customer. Shipments and customers are joined first, so events are shuffled only once."""
    booking_lookup = _build_booking_lookup(shipments, customers)
    return _fill_unknown_member(
        lookup(events, booking_lookup, "booking_ref", salting=salting),
        booking_lookup,
        "customer_sk",
        "customer_id",
    )


def with_customer_and_version(
    events: DataFrame,
    shipments: DataFrame,
    customers: DataFrame,
    versions: DataFrame,
    salting: Salting,
    source_code_columns: Sequence[str] = (),
) -> DataFrame:
    """Combine `with_source_codes`, `with_customer` and `with_container_version` in one shuffle of persisted events."""
    booking_lookup = _build_booking_lookup(shipments, customers)
    version_lookup = _build_version_lookup(versions)
    joined = lookup_with_version(
        events,
        booking_lookup,
        "booking_ref",
        version_lookup,
        "container_no",
        "to_date(event_ts)",
        salting,
    )
    enriched = _fill_unknown_member(
        with_source_codes(joined, source_code_columns),
        booking_lookup,
        "customer_sk",
        "customer_id",
    )
    return _fill_unknown_version(enriched, version_lookup)


def with_source_codes(events: DataFrame, code_columns: Sequence[str]) -> DataFrame:
    """Preserve source codes that a failed lookup would overwrite, e.g. copy ``port_code`` to ``sent_port_code``."""
    return events.selectExpr("*", *(f"{name} AS sent_{name}" for name in code_columns))


def with_vessel(events: DataFrame, voyages: DataFrame, vessels: DataFrame) -> DataFrame:
    """Add the vessel of the event's voyage, resolved against the vessel dimension."""
    vessel_lookup = _select_lookup_columns(vessels, "vessel_sk", "vessel_id")
    voyage_lookup = lookup(
        voyages.select("voyage_no", "vessel_id"),
        vessel_lookup,
        "vessel_id",
        how="inner",
    )
    return _fill_unknown_member(
        lookup(events, voyage_lookup, "voyage_no"),
        voyage_lookup,
        "vessel_sk",
        "vessel_id",
    )


def filter_known_containers(facts: DataFrame) -> DataFrame:
    """Return the facts that resolved to a known container in the fleet."""
    return facts.filter(f"container_no <> '{UNKNOWN}'")


def _build_booking_lookup(shipments: DataFrame, customers: DataFrame) -> DataFrame:
    bookings = shipments.select("booking_ref", "customer_id")
    customer_lookup = _select_lookup_columns(customers, "customer_sk", "customer_id")
    return lookup(
        bookings,
        customer_lookup,
        "customer_id",
        how="inner",
        salting=Salting(bookings, "booking_ref"),
    )


def _build_version_lookup(versions: DataFrame) -> DataFrame:
    return _select_lookup_columns(
        versions, "container_sk", *_CONTAINER_COLUMNS, "valid_from", "valid_to"
    )


def _fill_unknown_version(joined: DataFrame, version_lookup: DataFrame) -> DataFrame:
    with_defaults = joined.withColumns(
        {
            "container_no": expr("IF(valid_from IS NULL, NULL, container_no)"),
            "valid_from": expr(f"coalesce(valid_from, DATE '{UNKNOWN_DATE}')"),
        }
    )
    return _fill_unknown_member(
        with_defaults.drop("valid_to"),
        version_lookup,
        "container_sk",
        *_CONTAINER_COLUMNS,
    )


def _select_lookup_columns(
    dimension: DataFrame, surrogate_key: str, *columns: str
) -> DataFrame:
    return dimension.selectExpr(
        *columns, *([surrogate_key] if surrogate_key in dimension.columns else [])
    )


def _fill_unknown_member(
    joined: DataFrame, lookup_df: DataFrame, surrogate_key: str, *code_columns: str
) -> DataFrame:
    fill_exprs = {name: expr(f"coalesce({name}, '{UNKNOWN}')") for name in code_columns}
    if surrogate_key in lookup_df.columns:
        fill_exprs[surrogate_key] = expr(f"coalesce({surrogate_key}, {UNKNOWN_KEY})")
    return joined.withColumns(fill_exprs)
