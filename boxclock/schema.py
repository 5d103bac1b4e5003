"""The columns and keys of every table. Schemas are always declared, never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

UNKNOWN = "UNKNOWN"
UNKNOWN_NAME = "Unknown"
UNKNOWN_KEY = -1
UNKNOWN_DATE = "1900-01-01"

EVENT_FIELDS = (
    "event_id",
    "container_no",
    "event_type",
    "event_ts",
    "port_code",
    "booking_ref",
    "voyage_no",
)
EVENT_TYPES = ("LOAD", "DISC", "GTOT", "GTIN")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and primary key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


def _typed_columns(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


def _string_columns(*names: str) -> dict[str, str]:
    return _typed_columns("string", *names)


_LINEAGE_COLUMNS = {"source_file": "string", "loaded_at": "timestamp_ntz"}


@dataclass(frozen=True, eq=False)
class ReferenceTable:
    """A master data table that is delivered as full snapshot files.

    String columns are treated as codes and uppercased unless listed in ``free_text``.
    Every column is required unless listed in ``optional``.
    """

    name: str
    file_name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    free_text: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]

    @property
    def raw(self) -> Table:
        return Table(
            f"raw.{self.name}", _string_columns(*self.columns) | _LINEAGE_COLUMNS
        )

    @property
    def staged(self) -> Table:
        return Table(
            f"stg.{self.name}", {**self.columns, "loaded_at": "timestamp_ntz"}, self.key
        )


_CONTAINER_STATE = _string_columns("container_no", "container_type", "owner_type")

REFERENCE_TABLES = {
    table.name: table
    for table in (
        ReferenceTable(
            "port",
            "ports.csv",
            _string_columns("port_code", "port_name", "country"),
            key=("port_code",),
            free_text=("port_name",),
        ),
        ReferenceTable(
            "customer",
            "customers.csv",
            _string_columns("customer_id", "customer_name", "segment"),
            key=("customer_id",),
            free_text=("customer_name", "segment"),
        ),
        ReferenceTable(
            "vessel",
            "vessels.csv",
            _string_columns("vessel_id", "vessel_name", "imo_no"),
            key=("vessel_id",),
            free_text=("vessel_name", "imo_no"),
        ),
        ReferenceTable(
            "container",
            "containers.csv",
            _CONTAINER_STATE | {"effective_date": "date"},
            key=("container_no",),
        ),
        ReferenceTable(
            "container_change",
            "container_changes.csv",
            _CONTAINER_STATE | {"effective_date": "date"},
            key=("container_no", "effective_date"),
        ),
        ReferenceTable(
            "voyage",
            "voyages.csv",
            _string_columns("voyage_no", "vessel_id", "origin_port", "destination_port")
            | _typed_columns("timestamp_ntz", "departure_ts", "arrival_ts"),
            key=("voyage_no",),
        ),
        ReferenceTable(
            "shipment",
            "shipments.csv",
            _string_columns(
                "booking_ref",
                "customer_id",
                "container_no",
                "voyage_no",
                "origin_port",
                "destination_port",
            ),
            key=("booking_ref",),
        ),
        ReferenceTable(
            "tariff_tier",
            "tariff_tiers.csv",
            _string_columns("charge_type", "container_type")
            | {"from_day": "int", "to_day": "int", "rate_usd": "decimal(10,2)"},
            key=("charge_type", "container_type", "from_day"),
            optional=("to_day",),
        ),
    )
}

# Landing and load control

# Name of the top-level run log step, which wraps an entire run.
TRANSFORM_STEP = "etl.run_transform"

RAW_EVENTS = Table(
    "raw.container_event",
    {"raw_id": "bigint"} | _string_columns(*EVENT_FIELDS) | _LINEAGE_COLUMNS,
    ("raw_id",),
)

LANDED_EVENTS = Table(
    RAW_EVENTS.name, {**RAW_EVENTS.columns, "line_no": "bigint"}, RAW_EVENTS.key
)

FILE_MANIFEST = Table(
    "etl.file_manifest",
    {"file_name": "string", "loaded_at": "timestamp_ntz"}
    | _typed_columns("bigint", "row_count", "text_chars", "run_id"),
    ("file_name",),
)

RUN_LOG = Table(
    "etl.run_log",
    {"run_id": "bigint", "step_name": "string"}
    | _typed_columns("timestamp_ntz", "start_ts", "end_ts")
    | _typed_columns("bigint", "rows_read", "rows_inserted", "rows_rejected")
    | _string_columns("status", "error_message"),
    ("run_id",),
)

# Staging

STAGED_EVENTS = Table(
    "stg.container_event",
    {**RAW_EVENTS.columns, "event_ts": "timestamp_ntz", "run_id": "bigint"},
    ("event_id",),
)

REJECTED_EVENTS = Table(
    "stg.rejected_event",
    {
        "raw_id": "bigint",
        "event_id": "string",
        "original": f"struct<{', '.join(f'{name}: string' for name in EVENT_FIELDS)}>",
        "reject_reason": "string",
        **_LINEAGE_COLUMNS,
        "run_id": "bigint",
    },
    ("raw_id",),
)

REJECTED_REFERENCE = Table(
    "stg.rejected_reference",
    {
        "table_name": "string",
        "bad_column": "string",
        "original": "map<string, string>",
        **_LINEAGE_COLUMNS,
    },
)

# Dimensions

DIM_DATE = Table(
    "dw.dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day_of_month": "int",
        "day_name": "string",
        "is_weekend": "boolean",
        "week_of_year": "int",
        "month_no": "int",
        "month_name": "string",
        "year_month": "string",
        "quarter_no": "int",
        "year_no": "int",
    },
    ("date_key",),
)

DIM_CONTAINER = Table(
    "dw.dim_container",
    {
        "container_sk": "bigint",
        **_CONTAINER_STATE,
        "version_no": "int",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
        "applied_at": "timestamp_ntz",
    },
    ("container_no", "valid_from"),
)


def _build_scd1_dimension(source: ReferenceTable) -> Table:
    columns = {
        f"{source.name}_sk": "bigint",
        **source.columns,
        "updated_at": "timestamp_ntz",
        "updates": "bigint",
    }
    return Table(f"dw.dim_{source.name}", columns, source.key)


SCD1_DIMENSIONS = {
    name: _build_scd1_dimension(REFERENCE_TABLES[name])
    for name in ("port", "customer", "vessel", "tariff_tier")
}

# Unknown member rows, used when a dimension lookup fails. Values are in column order.
UNKNOWN_MEMBERS = {
    "port": (UNKNOWN, UNKNOWN_NAME, "XX"),
    "customer": (UNKNOWN, UNKNOWN_NAME, UNKNOWN_NAME),
    "vessel": (UNKNOWN, UNKNOWN_NAME, "0000000"),
}

# Facts

FACT_COLUMNS = {
    "event_id": "string",
    **_CONTAINER_STATE,
    "valid_from": "date",
    **_string_columns("port_code", "customer_id", "vessel_id"),
    "date_key": "int",
    "event_type": "string",
    "event_ts": "timestamp_ntz",
    **_string_columns("booking_ref", "voyage_no"),
}

# Business keys are stored alongside surrogate keys so queries can avoid joining to a large dimension.
# When a lookup fails, the source value is kept so the fact can be repaired once the dimension member arrives.
EVENT_FACT = Table(
    "dw.fact_container_event",
    FACT_COLUMNS
    | _string_columns("unlisted_container_no", "unlisted_port_code")
    | _typed_columns(
        "bigint",
        "container_sk",
        "port_sk",
        "customer_sk",
        "vessel_sk",
        "updates",
        "run_id",
    )
    | _LINEAGE_COLUMNS,
    ("event_id",),
)

# Events whose fact row was inserted by a correction because all their raw records were rejected in staging.
CORRECTION_INSERTS = Table(
    "dw.correction_insert", {"event_id": "string", "run_id": "bigint"}, ("event_id",)
)

FACT_REPAIRS = Table(
    "dw.fact_repair",
    {"run_id": "bigint", "event_id": "string"}
    | _typed_columns(
        "boolean",
        "version_changed",
        "port_changed",
        "customer_changed",
        "vessel_changed",
    ),
    ("event_id", "run_id"),
)

_GATE_TIMES = _typed_columns("timestamp_ntz", "disc_ts", "gtot_ts", "gtin_ts")

TRIPS = Table(
    "dw.trip",
    _string_columns("container_no", "booking_ref")
    | _GATE_TIMES
    | _typed_columns("timestamp_ntz", "first_event_ts", "last_event_ts")
    | {"gate_events": "bigint", "valid_from": "date"}
    | _string_columns("container_type", "owner_type", "customer_id", "port_code"),
    ("container_no", "booking_ref"),
)

CHARGE_COLUMNS = {
    "container_no": "string",
    "cycle_no": "int",
    **_string_columns(
        "charge_type",
        "booking_ref",
        "container_type",
        "owner_type",
        "customer_id",
        "port_code",
    ),
    "start_date": "date",
    "charge_days": "int",
    "is_open": "boolean",
    "charge_usd": "decimal(12,2)",
    "as_of_date": "date",
}

CHARGE_SURROGATE_KEYS = ("container_sk", "customer_sk", "port_sk")

CHARGE_FACT = Table(
    "dw.fact_dd_charge",
    CHARGE_COLUMNS
    | _typed_columns("bigint", *CHARGE_SURROGATE_KEYS)
    | {"date_key": "int", "valid_from": "date"},
    ("container_no", "cycle_no", "charge_type"),
)

# Snapshot of the tariff tiers used to price the stored charges.
PRICED_TIERS = Table("dw.priced_tariff_tier", REFERENCE_TABLES["tariff_tier"].columns)

CHARGE_LEDGER = Table(
    "dw.charge_ledger",
    {"run_no": "int"}
    | _string_columns("container_no", "booking_ref", "charge_type", "customer_id")
    | _typed_columns("decimal(12,2)", "old_usd", "new_usd", "change_usd")
    | {"run_id": "bigint"},
    ("run_id", "container_no", "booking_ref", "charge_type", "customer_id"),
)

# Data quality

CHECK_RESULTS = Table(
    "dq.check_result",
    {
        "run_id": "bigint",
        "run_ts": "timestamp_ntz",
        "check_no": "int",
        **_string_columns("check_name", "severity"),
        **_typed_columns("bigint", "failed_rows", "threshold"),
        "status": "string",
    },
    ("run_id", "check_no"),
)

QUARANTINE = Table(
    "dq.quarantine_cycle",
    _string_columns("container_no", "booking_ref", "issue")
    | _GATE_TIMES
    | {"detected_at": "timestamp_ntz"},
    ("container_no", "booking_ref"),
)

# Marts

EXPOSURE_MART = Table(
    "mart.v_dd_exposure",
    {
        "container_no": "string",
        "cycle_no": "int",
        **_string_columns("charge_type", "booking_ref", "container_type", "owner_type"),
        **_string_columns(
            "customer_id",
            "customer_name",
            "segment",
            "port_code",
            "port_name",
            "country",
        ),
        "start_date": "date",
        "year_month": "string",
        "charge_days": "int",
        "charge_usd": "decimal(12,2)",
        "is_open": "int",
        "over_free_time": "int",
        "as_of_date": "date",
    },
    CHARGE_FACT.key,
)

CALENDAR_MART = Table(
    "mart.v_date",
    {
        name: sql_type
        for name, sql_type in DIM_DATE.columns.items()
        if name != "week_of_year"
    }
    | {"is_weekend": "int"},
    DIM_DATE.key,
)

QUALITY_MART = Table("mart.v_dq_summary", CHECK_RESULTS.columns, ("check_no",))

QUARANTINE_MART = Table(
    "mart.v_quarantine_summary", {"issue": "string", "cycles": "bigint"}, ("issue",)
)

MARTS = (EXPOSURE_MART, CALENDAR_MART, QUALITY_MART, QUARANTINE_MART)

# Live tables, maintained by the streaming job

_LIVE_CHARGE_COLUMNS = _string_columns(
    "container_no",
    "booking_ref",
    "charge_type",
    "container_type",
    "owner_type",
    "customer_id",
    "port_code",
) | {
    name: CHARGE_FACT.columns[name]
    for name in ("start_date", "charge_days", "is_open", "charge_usd")
}

OPEN_CHARGES = Table(
    "live.open_charge", _LIVE_CHARGE_COLUMNS, (*TRIPS.key, "charge_type")
)

CLOSED_CHARGES = Table("live.closed_charge", _LIVE_CHARGE_COLUMNS, OPEN_CHARGES.key)

CONTAINER_STATUS = Table(
    "live.container_status",
    {
        **_string_columns("container_no", "status", "last_event_id"),
        "last_event_ts": "timestamp_ntz",
        **_string_columns("port_code", "booking_ref"),
        "events": "bigint",
    },
    ("container_no",),
)

PORT_ACTIVITY = Table(
    "live.port_daily_activity",
    {"port_code": "string", "event_date": "date"}
    | _typed_columns(
        "bigint", "loads", "discharges", "gate_outs", "gate_ins", "empty_surplus"
    ),
    ("port_code", "event_date"),
)

FILE_SCORES = Table(
    "live.file_score",
    {
        "source_file": "string",
        **_typed_columns(
            "bigint",
            "rows_read",
            "rows_rejected",
            "duplicates",
            "invalid_numbers",
            "late_events",
        ),
        "status": "string",
    },
    ("source_file",),
)

SEQUENCE_ALERTS = Table(
    "live.sequence_alert",
    _string_columns(
        "early_event_id", "late_event_id", "problem", "container_no", "booking_ref"
    )
    | {"seconds_apart": "bigint"},
    ("early_event_id", "late_event_id"),
)

STORED_TABLES = (
    *(
        LANDED_EVENTS,
        FILE_MANIFEST,
        *(table.raw for table in REFERENCE_TABLES.values()),
    ),
    *(
        STAGED_EVENTS,
        REJECTED_EVENTS,
        REJECTED_REFERENCE,
        *(table.staged for table in REFERENCE_TABLES.values()),
    ),
    *(DIM_DATE, DIM_CONTAINER, *SCD1_DIMENSIONS.values()),
    *(
        EVENT_FACT,
        CORRECTION_INSERTS,
        FACT_REPAIRS,
        CHARGE_FACT,
        PRICED_TIERS,
        CHARGE_LEDGER,
    ),
    *(CHECK_RESULTS, QUARANTINE, *MARTS),
    *(
        TRIPS,
        OPEN_CHARGES,
        CLOSED_CHARGES,
        CONTAINER_STATUS,
        PORT_ACTIVITY,
        FILE_SCORES,
        SEQUENCE_ALERTS,
    ),
)
