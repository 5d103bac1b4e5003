-- The audit log by step.
SELECT if(starts_with(step_name, 'raw.load_reference_file:'), 'raw.load_reference_file', step_name) AS step,
       count(*) AS runs,
       coalesce(sum(COLUMNS('rows_.*')), 0)::BIGINT,
       coalesce(sum(epoch(date_trunc('second', end_ts) - date_trunc('second', start_ts))), 0)::BIGINT AS seconds,
       min(status) AS status,
       min(run_id) AS first_run_id
FROM etl_run_log
GROUP BY step
