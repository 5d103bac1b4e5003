-- The audit rows of a first transform run.
SELECT step_no, step_name, COLUMNS('rows_.*')::BIGINT, 'success' AS status
FROM (
    SELECT 1, 'stg.load_reference_data', sum(rows_read), sum(rows_staged), sum(rows_read - rows_staged)
    FROM reference_staging_load
    UNION ALL
    SELECT 2, 'stg.load_container_event', count(*), count(*) - count(reject_reason), count(reject_reason)
    FROM event_verdicts
    UNION ALL
    SELECT 3, 'dw.load_dimensions', sum(closed_rows), sum(row_count - unknown_members), 0 FROM dimension_load
    UNION ALL
    SELECT 4, 'dw.load_fact_container_event', count(*), count(*), 0 FROM event_facts
    UNION ALL
    SELECT 5, 'dq.run_checks', count(*), count(*) FILTER (status = 'pass'), count(*) FILTER (status = 'fail')
    FROM check_results
    UNION ALL
    SELECT 6, 'dw.load_dd_charge', count(*), (SELECT count(*) FROM cycle_charges), count(issue) FROM import_cycles
) AS steps(step_no, step_name, rows_read, rows_inserted, rows_rejected)
