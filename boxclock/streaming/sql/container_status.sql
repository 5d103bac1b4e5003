-- Each known container's last fact.
SELECT container_no,
       CASE event_type WHEN 'LOAD' THEN 'at sea' WHEN 'DISC' THEN 'in terminal' WHEN 'GTOT' THEN 'with customer'
            ELSE 'empty' END AS status,
       event_id AS last_event_id, event_ts AS last_event_ts, port_code, booking_ref,
       count(*) OVER (PARTITION BY container_no) AS events
FROM event_facts
WHERE container_no <> 'UNKNOWN'
QUALIFY row_number() OVER (PARTITION BY container_no ORDER BY event_ts DESC, event_id DESC) = 1
