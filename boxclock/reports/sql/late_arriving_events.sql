-- Staged events dated before their file's day.
SELECT event_id, event_type, event_ts, file_day, (file_day - event_ts::DATE)::INTEGER AS days_late
FROM staged_events JOIN file_days USING (source_file)
WHERE event_ts::DATE < file_day
