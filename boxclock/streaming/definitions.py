"""SQL definitions of the results when each delivery is processed as a separate batch."""

from boxclock.definitions import build_definition_sql

DELIVERY_OUTCOMES = f"""
SELECT raw_id, event_id, outcome
FROM ({build_definition_sql("event_staging_incremental", batched_events="SELECT *, loaded_at AS batch_no FROM cleaned_events")})
"""

_BATCH_THEN_DELIVERIES = """
SELECT *, if(loaded_at < '2026-06-02', '-infinity', loaded_at) AS batch_no FROM cleaned_events
"""

EXPOSURE_AFTER_TAKEOVER = build_definition_sql(
    "exposure_rows",
    batched_events=_BATCH_THEN_DELIVERIES,
    event_verdicts="SELECT * FROM batch_verdicts",
)
