-- Facts that contradict a partner or lack one.
SELECT 'GTOT before DISC' AS problem, count(DISTINCT event_id) AS events
FROM partner_events WHERE event_type = 'DISC' AND partner_type = 'GTOT' AND partner_ts < event_ts
UNION ALL
SELECT 'GTOT before DISC, same version', count(DISTINCT event_id)
FROM partner_events WHERE event_type = 'DISC' AND partner_type = 'GTOT' AND partner_ts < event_ts AND same_version
UNION ALL
SELECT 'GTIN before GTOT', count(DISTINCT event_id)
FROM partner_events WHERE event_type = 'GTOT' AND partner_type = 'GTIN' AND partner_ts < event_ts
UNION ALL
SELECT 'GTIN without GTOT', count(*)
FROM event_facts
WHERE event_type = 'GTIN' AND container_no <> 'UNKNOWN'
  AND event_id NOT IN (SELECT event_id FROM partner_events WHERE partner_type = 'GTOT')
