-- All pairs of facts of one known container and booking.
SELECT container_no, booking_ref, a.event_id, a.event_type, a.event_ts, b.event_id AS partner_id,
       b.event_type AS partner_type, b.event_ts AS partner_ts, a.valid_from = b.valid_from AS same_version
FROM event_facts a JOIN event_facts b USING (container_no, booking_ref)
WHERE container_no <> 'UNKNOWN'
