"""Single access point for all warehouse layers, whether stored or derived on demand."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from boxclock import schema
from boxclock.functions.dates import date_key, date_literal
from boxclock.layers import charges, cycles, dimensions, facts, staging
from boxclock.layers.reference import stage_reference
from boxclock.operators.lookups import (
    Salting,
    is_large_input,
    with_keys_in,
    without_keys_in,
)
from boxclock.operators.rows import union_by_name
from boxclock.sources.folders import materialize, materialize_measured
from boxclock.sources.raw import RawFolder, RawLayer, get_raw_layer
from boxclock.sources.warehouse import ArrivalOffset, Warehouse

ALL_LOOKUPS = ("port", "customer", "vessel")

# Stream state keys: the last applied micro-batch and the latest event time reflected in the live charges.
LAST_STREAM_BATCH = "stream.batch_id"
LATEST_LIVE_EVENT = f"{schema.TRIPS.name}.event_ts"

# State key set by a correction or repair to signal that the stream's trips are out of sync with the facts.
FACTS_REVISED = f"{schema.EVENT_FACT.name}.revised"

_SKEWED_KEYS = ("container_no", "booking_ref")


class Layers:
    """Read each layer from ``warehouse`` if it is stored there, or derive it from the upstream layer.

    This lets the same report run on a loaded warehouse or directly on raw tables. ``lookups``
    lists the dimensions, besides the container, that derived facts are joined to; omitting one
    skips its join and its column. Trips and their downstream results are computed on first use
    and cached, so create a new instance after the facts change. Once a stream maintains the
    charges, its trips and charges are returned instead of those from the last batch load.
    """

    def __init__(
        self,
        raw: RawLayer,
        warehouse: Warehouse | None = None,
        lookups: Collection[str] = ALL_LOOKUPS,
    ):
        self.raw = raw
        self._warehouse = warehouse
        self._lookups = lookups
        self._derived: dict[str, DataFrame] = {}
        self._holds_events = False
        self._holds_facts = False

    def _is_stored(self, table: schema.Table) -> bool:
        return self._warehouse is not None and self._warehouse.has(table)

    def _layer(self, table: schema.Table, derive: Callable[[], DataFrame]) -> DataFrame:
        if self._is_stored(table):
            return self._warehouse.read(table)
        if table.name not in self._derived:
            self._derived[table.name] = derive()
        return self._derived[table.name]

    @property
    def is_live(self) -> bool:
        """Whether the charges are maintained by a stream."""
        return self._warehouse is not None and self._warehouse.has_rows(schema.TRIPS)

    def reference(self, name: str) -> DataFrame:
        """Return the staged rows of a reference table."""
        table = schema.REFERENCE_TABLES[name]
        return self._layer(
            table.staged, lambda: stage_reference(self.raw.reference(name), table)
        )

    @property
    def staged_events(self) -> DataFrame:
        return self._layer(
            schema.STAGED_EVENTS, lambda: staging.stage_events(self.raw.events())
        )

    def staged_after(self, watermark: ArrivalOffset | None) -> DataFrame:
        """Return the staged events that arrived after a watermark."""
        if self._is_stored(schema.STAGED_EVENTS):
            return self._warehouse.read(schema.STAGED_EVENTS, watermark)
        return (
            self.staged_events.filter(watermark.is_before_row())
            if watermark
            else self.staged_events
        )

    @property
    def rejected_events(self) -> DataFrame:
        return self._layer(
            schema.REJECTED_EVENTS,
            lambda: self.verdicts.filter("reject_reason IS NOT NULL"),
        )

    @property
    def verdicts(self) -> DataFrame:
        """All raw events that went through staging validation, with a ``reject_reason`` for those rejected."""
        if self._is_stored(schema.STAGED_EVENTS):
            return union_by_name(self.staged_events, self.rejected_events)
        return staging.judge_events(self.raw.events())

    def judged_once(self) -> Layers:
        """Materialize staging in scratch space for repeated reads, unless already stored, and return ``self``."""
        if not self._is_stored(schema.STAGED_EVENTS):
            validation_results = materialize(self.verdicts, dense=True)
            valid_events = validation_results.filter("reject_reason IS NULL").select(
                *schema.RAW_EVENTS.columns
            )
            self._derived[schema.STAGED_EVENTS.name], self._holds_events = (
                valid_events,
                True,
            )
            self._derived[schema.REJECTED_EVENTS.name] = validation_results.filter(
                "reject_reason IS NOT NULL"
            )
        return self

    def resolved_once(self) -> Layers:
        """Materialize the facts in scratch space, unless already stored, and return ``self``."""
        if not self._is_stored(schema.EVENT_FACT):
            self._derived[schema.EVENT_FACT.name], self._holds_facts = (
                materialize(self.facts, dense=True),
                True,
            )
        return self

    def dimension(self, name: str) -> DataFrame:
        """Return the port, customer, vessel or tariff tier dimension, including its unknown member if it has one."""
        table = schema.SCD1_DIMENSIONS[name]
        return self._layer(
            table, lambda: dimensions.with_unknown_member(self.reference(name), name)
        )

    @property
    def calendar(self) -> DataFrame:
        return self._layer(
            schema.DIM_DATE, lambda: dimensions.calendar(self.staged_events)
        )

    @property
    def versions(self) -> DataFrame:
        """The SCD Type 2 container dimension, including the unknown member."""

        def build_versions() -> DataFrame:
            initial_versions = dimensions.build_initial_versions(
                self.reference("container")
            )
            history = dimensions.apply_container_changes(
                initial_versions, self.reference("container_change")
            )
            return dimensions.with_unknown_container(history).drop("container_sk")

        return self._layer(schema.DIM_CONTAINER, build_versions)

    def resolve(self, events: DataFrame, source_codes: Sequence[str] = ()) -> DataFrame:
        """Build facts by joining staged events to the dimensions.

        The original values of the columns in ``source_codes`` are preserved as ``sent_<name>``.
        """
        salting = self.salting(events)
        is_materialized = self._holds_events or self._is_stored(schema.STAGED_EVENTS)
        if "customer" in self._lookups and is_materialized and is_large_input(events):
            tables = (
                self.reference("shipment"),
                self.dimension("customer"),
                self.versions,
            )
            enriched = self._with_vessel(
                self._with_port(
                    facts.with_customer_and_version(
                        events, *tables, salting, source_codes
                    )
                )
            )
        else:
            events = self._with_vessel(facts.with_source_codes(events, source_codes))
            enriched = self._locate(self._with_customer(events, salting), salting)
        return enriched.withColumn("date_key", date_key("event_ts"))

    def trips_of(self, events: DataFrame) -> DataFrame:
        """Build trips from staged events.

        A booking has only one customer, so the customer lookup runs per trip rather than per event.
        """
        salting = self.salting(events)
        trips = cycles.build_trips(self._locate(events, salting))
        return self._with_customer(trips, replace(salting, spread_by="container_no"))

    def salting(self, events: DataFrame) -> Salting:
        """Return the salting strategy for hot keys in staged events.

        If staging is not stored, raw events are sampled instead because they are cheaper to read.
        """
        is_staging_stored = self._is_stored(schema.STAGED_EVENTS)
        return (
            Salting(events, "event_id", _SKEWED_KEYS)
            if is_staging_stored
            else self._salting_by_raw_events
        )

    @cached_property
    def _salting_by_raw_events(self) -> Salting:
        return Salting(
            staging.clean_events(self.raw.events()), "event_id", _SKEWED_KEYS
        )

    def _locate(self, events: DataFrame, salting: Salting) -> DataFrame:
        return facts.with_container_version(
            self._with_port(events), self.versions, salting
        )

    def _with_port(self, events: DataFrame) -> DataFrame:
        return (
            facts.with_port(events, self.dimension("port"))
            if "port" in self._lookups
            else events.drop("port_code")
        )

    def _with_vessel(self, events: DataFrame) -> DataFrame:
        if "vessel" not in self._lookups:
            return events
        return facts.with_vessel(
            events, self.reference("voyage"), self.dimension("vessel")
        )

    def _with_customer(self, df: DataFrame, salting: Salting) -> DataFrame:
        if "customer" not in self._lookups:
            return df
        return facts.with_customer(
            df, self.reference("shipment"), self.dimension("customer"), salting
        )

    @property
    def facts(self) -> DataFrame:
        return self._layer(schema.EVENT_FACT, lambda: self.resolve(self.staged_events))

    @property
    def unstaged_facts(self) -> DataFrame:
        """Event IDs of facts inserted by a correction that have no matching staged event."""
        if not self._is_stored(schema.CORRECTION_INSERTS):
            return self.raw.events().select("event_id").limit(0)
        inserted_ids = (
            self._warehouse.read(schema.CORRECTION_INSERTS)
            .select("event_id")
            .distinct()
        )
        join_keys = ["event_id"]
        return without_keys_in(
            inserted_ids,
            with_keys_in(self.staged_events, inserted_ids, join_keys),
            join_keys,
        )

    def rereadable(self, fact_subset: DataFrame) -> DataFrame:
        """Materialize a subset of the facts for repeated reads, unless the fact table is already stored."""
        return (
            fact_subset
            if self._is_stored(schema.EVENT_FACT)
            else materialize(fact_subset)
        )

    @cached_property
    def _measured_trips(self) -> tuple[DataFrame, dict[str, Any]]:
        if self.is_live:
            stored_trips = self._warehouse.read(schema.TRIPS)
            metrics = stored_trips.selectExpr(
                *(f"{sql} AS {name}" for name, sql in cycles.TRIP_METRICS.items())
            )
            return stored_trips, metrics.first().asDict()
        has_materialized_facts = self._holds_facts or self._is_stored(schema.EVENT_FACT)
        trips = (
            cycles.build_trips(self.facts)
            if has_materialized_facts
            else self.trips_of(self.staged_events)
        )
        return materialize_measured(trips, dense=True, **cycles.TRIP_METRICS)

    @cached_property
    def _measured_cycles(self) -> tuple[DataFrame, dict[str, Any]]:
        """Trips covering at least all cycles, with their metrics.

        For a large stored fact table, cycles are numbered while the trips are built.
        """
        if not (self._cycles_come_from_stored_facts and is_large_input(self.facts)):
            return self._measured_trips
        trips = cycles.build_numbered_trips(
            self.facts, Salting(self.facts, "event_id").is_hot("container_no")
        )
        materialized_trips, metrics = materialize_measured(
            trips, dense=True, **cycles.CYCLE_METRICS
        )
        return materialized_trips, metrics | {"latest_day": self._latest_day()}

    @property
    def trips(self) -> DataFrame:
        return self._measured_trips[0]

    @property
    def trip_totals(self) -> dict[str, Any]:
        return self._measured_cycles[1]

    @property
    def as_of(self) -> date | None:
        """The event date of the latest fact."""
        return self.trip_totals["latest_day"]

    @cached_property
    def _judged_cycles(self) -> DataFrame:
        return cycles.validate_cycles(self._measured_cycles[0], self.as_of).drop(
            *cycles.TRIP_SPAN_COLUMNS
        )

    @cached_property
    def cycles(self) -> DataFrame:
        """All cycles, valid or not, without ``cycle_no``."""
        return self._judged_cycles.drop("cycle_no")

    def unsettled_cycles(self) -> DataFrame:
        """Return a superset of the open or invalid cycles. Cheaper than `cycles`, but not suitable for pricing."""
        if not self._cycles_come_from_stored_facts:
            return self.cycles
        return cycles.validate_cycles(
            materialize(cycles.get_open_or_invalid_trips(self.facts), dense=True),
            self._latest_day(),
        )

    @property
    def _cycles_come_from_stored_facts(self) -> bool:
        has_trips = self.is_live or vars(self).keys() & {
            "_measured_trips",
            "_measured_cycles",
        }
        return self._is_stored(schema.EVENT_FACT) and not has_trips

    def _latest_day(self) -> date | None:
        return self.facts.selectExpr("to_date(max(event_ts))").first()[0]

    @cached_property
    def numbered_cycles(self) -> DataFrame:
        """The valid cycles, with ``cycle_no``."""
        return cycles.number_cycles(self._judged_cycles)

    @property
    def quarantine(self) -> DataFrame:
        return self._layer(
            schema.QUARANTINE, lambda: cycles.get_quarantined_cycles(self.cycles)
        )

    @property
    def price_bands(self) -> DataFrame:
        return charges.price_bands(self.dimension("tariff_tier"))

    @property
    def priced_tiers(self) -> DataFrame:
        """The tariff tiers used to calculate `charges`.

        These differ from the current tiers if rates have changed since the charges were stored.
        """
        has_snapshot = self._is_stored(schema.PRICED_TIERS)
        return (
            self._warehouse.read(schema.PRICED_TIERS)
            if has_snapshot
            else self.dimension("tariff_tier")
        )

    @property
    def priced_bands(self) -> DataFrame:
        return charges.price_bands(self.priced_tiers)

    @property
    def charges(self) -> DataFrame:
        """The charges, for callers that do not need ``cycle_no``, which takes an extra shuffle to derive."""
        if self.is_live or self._is_stored(schema.CHARGE_FACT):
            return read_stored_charges(self._warehouse)
        return charges.calculate_charges(self.cycles, self.price_bands)

    @property
    def numbered_charges(self) -> DataFrame:
        """The charges with ``cycle_no``.

        Live charges are numbered at read time because one late-arriving event can renumber many cycles.
        """
        if self._is_stored(schema.CHARGE_FACT) and not self.is_live:
            return read_stored_charges(self._warehouse)
        return charges.calculate_charges(self.numbered_cycles, self.priced_bands)


def read_stored_charges(warehouse: Warehouse) -> DataFrame:
    """Read the live charges if a stream maintains them, otherwise the charges from the last batch load."""
    if not warehouse.has_rows(schema.TRIPS):
        return warehouse.read(schema.CHARGE_FACT).select(*schema.CHARGE_COLUMNS)
    live_charges = union_by_name(
        warehouse.read(schema.CLOSED_CHARGES), warehouse.read(schema.OPEN_CHARGES)
    )
    return live_charges.withColumn(
        "as_of_date", date_literal(warehouse.watermark(LATEST_LIVE_EVENT).date())
    )


def open_layers(spark: SparkSession, path: str, *lookups: str) -> Layers:
    """Open the layers at ``path``, which is either a warehouse or a folder of raw tables.

    On raw tables, facts and charges include the port, customer or vessel only if it is listed in ``lookups``.
    """
    warehouse = Warehouse(spark, path)
    if warehouse.version:
        return Layers(get_raw_layer(warehouse), warehouse, lookups)
    return Layers(RawFolder(spark, path), lookups=lookups)
