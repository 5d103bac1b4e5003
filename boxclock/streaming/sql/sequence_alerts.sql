-- All contradicting pairs of staged events.
SELECT a.event_id AS early_event_id, b.event_id AS late_event_id, a.event_type || ' before ' || b.event_type AS problem,
       container_no, booking_ref, epoch(b.event_ts - a.event_ts)::BIGINT AS seconds_apart
FROM staged_events a JOIN staged_events b USING (container_no, booking_ref)
WHERE a.event_ts < b.event_ts AND problem IN ('GTOT before DISC', 'GTIN before GTOT')
