-- Shipments with gate events but no charge.
SELECT s.booking_ref, s.customer_id, s.destination_port, count(*) AS events, min(e.event_ts) AS first_event_ts,
       CASE WHEN s.booking_ref IN (SELECT booking_ref FROM import_cycles WHERE issue IS NULL) THEN 'no tariff'
            WHEN s.booking_ref IN (SELECT booking_ref FROM import_cycles) THEN 'quarantined'
            ELSE 'unknown container' END AS reason
FROM staged_shipments s
JOIN staged_events e ON e.booking_ref = s.booking_ref AND e.event_type <> 'LOAD'
ANTI JOIN cycle_charges c ON c.booking_ref = s.booking_ref
GROUP BY s.booking_ref, s.customer_id, s.destination_port
