"""SQL definitions for loads that run through the warehouse layers more than once or start from a special state."""

from boxclock.definitions import build_definition_sql
from boxclock.quality.checks import CHECKS
from boxclock.schema import REFERENCE_TABLES

EARLY_EVENTS = "SELECT * FROM raw_container_event WHERE loaded_at < '2026-06-02'"
_EARLY_CHECK_TIME = "SELECT TIMESTAMP '2026-06-01 02:00'"

TWO_BATCH_OVERRIDES = {
    "batched_events": "SELECT *, loaded_at >= '2026-06-02' AS batch_no FROM cleaned_events",
    "event_verdicts": "SELECT * FROM batch_verdicts",
}

_CORRECTIONS = """
SELECT DISTINCT ON (event_id) * FROM event_verdicts WHERE reject_reason LIKE 'duplicate%' ORDER BY raw_id DESC
"""

NO_CHARGES = "SELECT * FROM cycle_charges LIMIT 0"

FIRST_TRANSFORM_STEPS = build_definition_sql(
    "transform_steps", checked_charges=NO_CHARGES
)

NAMED_CHECK_RESULTS = f"""
SELECT check_no, {[check.name for check in CHECKS]}[check_no] AS check_name, * EXCLUDE (check_no)
FROM ({build_definition_sql("check_results")})
"""

LATEST_CHECK_RUN = f"""
WITH earlier AS ({build_definition_sql("check_results", raw_events=EARLY_EVENTS, check_time=_EARLY_CHECK_TIME)}),
     latest AS ({build_definition_sql("check_results")})
SELECT latest.*, TIMESTAMP '2026-06-30 02:00' AS run_ts, earlier.failed_rows AS previous_failed_rows,
       row_number() OVER (ORDER BY latest.failed_rows DESC, check_no)::INTEGER AS list_position
FROM latest JOIN earlier USING (check_no)
"""

CORRECTED_FACTS = f"""
WITH loaded AS ({build_definition_sql("event_facts")}),
     resent AS ({build_definition_sql("event_facts", staged_events=_CORRECTIONS)}),
     written AS (
         SELECT r.*, if(s.event_id IS NULL, 'inserted', 'updated') AS merge_action
         FROM resent r LEFT JOIN loaded s USING (event_id)
         WHERE (r.event_ts, r.event_type, r.container_no, r.valid_from, r.port_code)
               IS DISTINCT FROM (s.event_ts, s.event_type, s.container_no, s.valid_from, s.port_code)
     )
SELECT * EXCLUDE (container_type, owner_type)
FROM (FROM written UNION ALL SELECT *, 'unchanged' FROM loaded ANTI JOIN written USING (event_id))
"""

INCREMENTAL_TOTALS = f"""
WITH early AS ({build_definition_sql("warehouse_totals", raw_events=EARLY_EVENTS)}),
     ungated AS ({build_definition_sql("warehouse_totals", **TWO_BATCH_OVERRIDES)}),
     at_once AS ({build_definition_sql("warehouse_totals")}),
     gated AS (
         SELECT * REPLACE (coalesce((SELECT charge_rows FROM early WHERE stops_next_run), charge_rows) AS charge_rows,
                           coalesce((SELECT total_usd FROM early WHERE stops_next_run), total_usd) AS total_usd)
         FROM ungated
     )
SELECT * EXCLUDE (stops_next_run)
FROM (
    SELECT 'first' AS run_name, staged_events + rejected_rows AS rows_read, * FROM early
    UNION ALL SELECT 'second', (SELECT count(*) FROM raw_container_event WHERE loaded_at >= '2026-06-02'), * FROM gated
    UNION ALL SELECT 'third', 0, * FROM gated
    UNION ALL SELECT 'full', staged_events + rejected_rows, * FROM at_once
)
"""

TABLES_AFTER_RESTART = f"""
SELECT unnest(['stg.container_event', 'stg.rejected_event', 'dw.fact_container_event', 'dq.quarantine_cycle',
               'dw.fact_dd_charge']) AS table_name,
       unnest(counts) AS row_count, unnest(counts) AS distinct_keys,
       unnest([NULL, NULL, NULL, NULL, total_usd]) AS total_usd
FROM (
    SELECT [staged_events, rejected_rows, staged_events, quarantined_cycles, charge_rows] AS counts, total_usd
    FROM ({INCREMENTAL_TOTALS})
    WHERE run_name = 'second'
)
"""

_REFRESHED_TABLES = """
SELECT * FROM layer_row_counts WHERE label = 'raw.container_event' OR NOT starts_with(label, 'raw')
UNION ALL SELECT 'dq.quarantine_cycle', count(*) FROM cycle_quarantine
"""

TABLES_AROUND_REFRESH = f"""
WITH early AS ({build_definition_sql("refreshed", refreshed=_REFRESHED_TABLES, raw_events=EARLY_EVENTS)}),
     whole AS ({build_definition_sql("refreshed", refreshed=_REFRESHED_TABLES)})
SELECT label AS table_name, early.row_count AS rows_before, (label = 'dw.dim_container')::BIGINT AS rows_after_reset,
       whole.row_count AS rows_after_reload
FROM early JOIN whole USING (label)
"""


def _oldest_snapshot_overrides(*table_names: str) -> dict[str, str]:
    return {
        f"raw_{name}": f"FROM main.raw_{name} QUALIFY loaded_at = min(loaded_at) OVER ()"
        for name in table_names
    }


_FACTS_WITH_CORRECTIONS = f"""
WITH loaded AS ({build_definition_sql("event_facts", **TWO_BATCH_OVERRIDES)}),
     written AS (
         FROM ({build_definition_sql("event_facts", staged_events=_CORRECTIONS, **TWO_BATCH_OVERRIDES)})
         ANTI JOIN loaded USING (event_id, event_ts, event_type, container_no, valid_from, port_code)
     )
FROM written UNION ALL FROM loaded ANTI JOIN written USING (event_id)
"""

_NIGHTLY_RUN_OVERRIDES = (
    {"raw_events": EARLY_EVENTS, **_oldest_snapshot_overrides("tariff_tier")},
    {**TWO_BATCH_OVERRIDES, **_oldest_snapshot_overrides("tariff_tier")},
    TWO_BATCH_OVERRIDES,
    {**TWO_BATCH_OVERRIDES, "priced_facts": _FACTS_WITH_CORRECTIONS},
)

_AUDITED_CHARGES = "SELECT *, (SELECT sum(mismatches) > 0 FROM charge_formula_check) AS stops_later_runs FROM cycle_charges"

_CHARGES_BY_RUN = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM ({build_definition_sql('audited', audited=_AUDITED_CHARGES, **overrides)})"
    for run_no, overrides in enumerate(_NIGHTLY_RUN_OVERRIDES, start=1)
)

LEDGER_ENTRIES = f"""
WITH nights AS MATERIALIZED ({_CHARGES_BY_RUN})
SELECT run_no + is_old AS run_no, container_no, booking_ref, charge_type, customer_id,
       sum(is_old * charge_usd)::DECIMAL(12, 2) AS old_usd, sum((1 - is_old) * charge_usd)::DECIMAL(12, 2) AS new_usd,
       (new_usd - old_usd)::DECIMAL(12, 2) AS change_usd
FROM nights, unnest([0, 1]) AS sides(is_old)
WHERE nights.run_no + is_old <= coalesce((SELECT min(run_no) FROM nights WHERE stops_later_runs), {len(_NIGHTLY_RUN_OVERRIDES)})
GROUP BY 1, 2, 3, 4, 5
HAVING old_usd <> new_usd
"""

_OLD_MASTER_DATA = _oldest_snapshot_overrides(*REFERENCE_TABLES)
_OLD_CONTAINERS = build_definition_sql("staged_containers", **_OLD_MASTER_DATA)

_VERSIONS_IN_TWO_STEPS = build_definition_sql(
    "container_history_incremental",
    staged_containers=f"""
        WITH known AS ({_OLD_CONTAINERS})
        FROM known UNION ALL FROM ({build_definition_sql("staged_containers")}) ANTI JOIN known USING (container_no)""",
    good_changes=f"""
        SELECT * REPLACE (TIMESTAMP '2000-01-01' AS loaded_at)
        FROM ({build_definition_sql("staged_changes", **_OLD_MASTER_DATA)}) SEMI JOIN ({_OLD_CONTAINERS}) USING (container_no)
        UNION ALL SELECT * REPLACE (TIMESTAMP '2000-01-02' AS loaded_at) FROM ({build_definition_sql("staged_changes")})""",
)

REPAIRED_FACTS = f"""
SELECT fact.*, (fact.container_no, fact.valid_from) <> (loaded.container_no, loaded.valid_from) AS version_changed,
       fact.port_code <> loaded.port_code AS port_changed, fact.customer_id <> loaded.customer_id AS customer_changed,
       fact.vessel_id <> loaded.vessel_id AS vessel_changed
FROM ({build_definition_sql("event_facts", container_versions=_VERSIONS_IN_TWO_STEPS)}) fact
JOIN ({build_definition_sql("event_facts", **_OLD_MASTER_DATA)}) loaded USING (event_id)
"""

CHARGES_WITH_VERSIONS = build_definition_sql(
    "traced",
    traced="""
    SELECT c.container_no, cycle_no, charge_type, charge_usd, strftime(start_date, '%Y%m%d')::INTEGER AS date_key,
           v.valid_from, v.valid_to, v.container_type AS version_type, v.owner_type, c.customer_id, c.port_code,
           start_date AS full_date
    FROM cycle_charges c
    JOIN event_facts f ON f.container_no = c.container_no AND f.booking_ref IS NOT DISTINCT FROM c.booking_ref
    JOIN container_versions v ON v.container_no = f.container_no AND v.valid_from = f.valid_from
    WHERE f.event_type = 'DISC'
    QUALIFY row_number() OVER (PARTITION BY c.container_no, cycle_no, charge_type ORDER BY v.valid_from DESC) = 1""",
)
