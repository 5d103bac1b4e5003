-- Median seconds of each step by outcome.
SELECT if(starts_with(step_name, 'raw.load_reference_file:'), 'raw.load_reference_file', step_name) AS step,
       count(*) AS finished_runs,
       median(epoch(end_ts - start_ts)) FILTER (status = 'success') AS median_success_seconds,
       median(epoch(end_ts - start_ts)) FILTER (status = 'failed') AS median_failed_seconds,
       max(epoch(end_ts - start_ts)) AS max_seconds
FROM etl_run_log
WHERE end_ts IS NOT NULL
GROUP BY step
