-- The figures and outcome of each quality check.
WITH figures(check_no, failed_rows) AS (
    SELECT 1, abs((SELECT count(*) FROM raw_events) - count(*)) FROM event_verdicts
    UNION ALL SELECT 2, abs((SELECT count(*) FROM staged_events) - count(*)) FROM priced_facts
    UNION ALL SELECT 3, count(*) - count(DISTINCT event_id) FROM priced_facts
    UNION ALL SELECT 4, count(*) FROM checked_charges WHERE charge_days < 1
    UNION ALL SELECT 5, sum(mismatches) FROM charge_formula_check
    UNION ALL SELECT 6, count(reject_reason) FROM event_verdicts
    UNION ALL SELECT 7, count(*) FROM priced_facts WHERE port_code = 'UNKNOWN'
    UNION ALL SELECT 8, sum(events) FROM container_number_validation WHERE NOT is_valid
    UNION ALL SELECT 9, count(*) FROM import_cycles WHERE issue = 'no DISC event'
    UNION ALL SELECT 10, count(*) FROM import_cycles WHERE issue = 'GTOT before DISC'
    UNION ALL SELECT 11, count(*) FROM import_cycles WHERE issue = 'GTIN without GTOT'
    UNION ALL SELECT 12, count(*) FROM long_open_cycles WHERE waiting_for = 'GTOT'
    UNION ALL SELECT 13, count(*) FROM long_open_cycles WHERE waiting_for = 'GTIN'
    UNION ALL SELECT 14, date_diff('hour', max(loaded_at), (FROM check_time)) FROM staged_events
)
SELECT *, if(failed_rows <= threshold, 'pass', 'fail') AS status
FROM (
    SELECT check_no, if(check_no <= 5, 'error', 'warning') AS severity, coalesce(failed_rows, 0)::BIGINT AS failed_rows,
           CASE check_no WHEN 6 THEN (SELECT count(*) // 50 FROM raw_events) WHEN 14 THEN 24 ELSE 0 END AS threshold
    FROM figures
)
