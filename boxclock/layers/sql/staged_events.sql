-- The accepted events.
SELECT event_id, raw_id, container_no, event_type, event_ts, port_code, booking_ref, voyage_no, source_file, loaded_at
FROM event_verdicts
WHERE reject_reason IS NULL
