-- Rejected raw events by reason.
SELECT reject_reason, count(*) AS rows_rejected, count(*) / (SELECT count(*) FROM raw_events) AS share_of_raw
FROM event_verdicts
WHERE reject_reason IS NOT NULL
GROUP BY reject_reason
