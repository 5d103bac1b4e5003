-- Each staged event with its container version, port, customer and vessel.
SELECT e.event_id,
       coalesce(v.container_no, 'UNKNOWN') AS container_no,
       coalesce(v.container_type, 'UNKNOWN') AS container_type,
       coalesce(v.owner_type, 'UNKNOWN') AS owner_type,
       coalesce(v.valid_from, DATE '1900-01-01') AS valid_from,
       if(e.port_code IN (SELECT port_code FROM staged_ports), e.port_code, 'UNKNOWN') AS port_code,
       if(s.customer_id IN (SELECT customer_id FROM staged_customers), s.customer_id, 'UNKNOWN') AS customer_id,
       if(y.vessel_id IN (SELECT vessel_id FROM staged_vessels), y.vessel_id, 'UNKNOWN') AS vessel_id,
       strftime(e.event_ts, '%Y%m%d')::INTEGER AS date_key,
       e.event_type, e.event_ts, e.booking_ref, e.voyage_no
FROM staged_events e
ASOF LEFT JOIN container_versions v ON v.container_no = e.container_no AND e.event_ts::DATE >= v.valid_from
LEFT JOIN staged_shipments s ON s.booking_ref = e.booking_ref
LEFT JOIN staged_voyages y ON y.voyage_no = e.voyage_no
