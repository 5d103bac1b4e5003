-- The first ten pairs of a discharge and an earlier gate-out.
SELECT event_id AS disc_event_id, partner_id AS gtot_event_id, container_no, booking_ref, event_ts AS disc_ts,
       partner_ts AS gtot_ts,
       epoch(date_trunc('hour', event_ts) - date_trunc('hour', partner_ts))::BIGINT // 3600 AS hours_gtot_before_disc
FROM partner_events
WHERE event_type = 'DISC' AND partner_type = 'GTOT' AND partner_ts < event_ts AND same_version
ORDER BY disc_ts, disc_event_id, gtot_event_id
LIMIT 10
