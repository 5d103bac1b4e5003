-- The quality of each file.
SELECT source_file, count(*) AS rows_read, count(reject_reason) AS rows_rejected,
       count(*) FILTER (reject_reason = 'duplicate in batch') AS duplicates,
       count(*) FILTER (reject_reason IS NULL AND NOT is_valid) AS invalid_numbers,
       count(*) FILTER (reject_reason IS NULL AND event_ts::DATE < file_day) AS late_events,
       if(50 * rows_rejected > rows_read, 'fail', 'pass') AS status
FROM event_verdicts
JOIN file_days USING (source_file)
LEFT JOIN container_number_validation USING (container_no)
GROUP BY source_file
