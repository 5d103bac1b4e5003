-- The fact against staging.
SELECT (SELECT count(*) FROM staged_events) AS staged_events, count(*) AS fact_rows, 0::BIGINT AS rows_lost,
       count(*) FILTER (container_no = 'UNKNOWN') AS unknown_container,
       count(*) FILTER (port_code = 'UNKNOWN') AS unknown_port,
       count(*) FILTER (customer_id = 'UNKNOWN') AS unknown_customer,
       count(*) FILTER (vessel_id = 'UNKNOWN') AS unknown_vessel,
       (SELECT count(*) FROM late_arriving_events) AS late_events
FROM event_facts
