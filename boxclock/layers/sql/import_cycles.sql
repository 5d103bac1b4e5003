-- One cycle per known container and booking, judged and numbered.
WITH moves AS (
    SELECT container_no, booking_ref,
           min(event_ts) FILTER (event_type = 'DISC') AS disc_ts,
           min(event_ts) FILTER (event_type = 'GTOT') AS gtot_ts,
           min(event_ts) FILTER (event_type = 'GTIN') AS gtin_ts,
           CASE WHEN disc_ts IS NULL THEN 'no DISC event'
                WHEN gtot_ts < disc_ts THEN 'GTOT before DISC'
                WHEN gtin_ts < gtot_ts THEN 'GTIN before GTOT'
                WHEN gtot_ts IS NULL AND gtin_ts IS NOT NULL THEN 'GTIN without GTOT'
           END AS issue,
           max(container_type) FILTER (event_type = 'DISC') AS container_type,
           arg_max(owner_type, valid_from) FILTER (event_type = 'DISC') AS owner_type,
           max(customer_id) FILTER (event_type = 'DISC' AND customer_id <> 'UNKNOWN') AS customer_id,
           max(port_code) FILTER (event_type = 'DISC' AND port_code <> 'UNKNOWN') AS port_code
    FROM priced_facts
    WHERE container_no <> 'UNKNOWN' AND event_type <> 'LOAD'
    GROUP BY container_no, booking_ref
)
SELECT container_no, booking_ref, disc_ts, gtot_ts, gtin_ts, issue,
       CASE WHEN issue IS NULL
            THEN row_number() OVER (PARTITION BY container_no, issue ORDER BY disc_ts, booking_ref NULLS FIRST)
       END::INTEGER AS cycle_no,
       container_type, owner_type,
       coalesce(customer_id, 'UNKNOWN') AS customer_id, coalesce(port_code, 'UNKNOWN') AS port_code
FROM moves
