-- Every raw event, cleaned and typed, with the flaw it has in itself.
SELECT *,
       CASE WHEN event_id IS NULL OR container_no IS NULL THEN 'missing key'
            WHEN event_ts IS NULL THEN 'invalid timestamp'
            WHEN coalesce(event_type, '') NOT IN ('LOAD', 'DISC', 'GTOT', 'GTIN') THEN 'invalid event type'
       END AS flaw
FROM (
    SELECT upper(nullif(trim(event_id, ' '), '')) AS event_id,
           upper(nullif(trim(container_no, ' '), '')) AS container_no,
           upper(nullif(trim(event_type, ' '), '')) AS event_type,
           CASE WHEN regexp_full_match(event_ts, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
                     AND trim(event_ts) >= '0001'
                THEN try_cast(trim(event_ts) AS TIMESTAMP) END AS event_ts,
           upper(nullif(trim(port_code, ' '), '')) AS port_code,
           upper(nullif(trim(booking_ref, ' '), '')) AS booking_ref,
           upper(nullif(trim(voyage_no, ' '), '')) AS voyage_no,
           raw_id, source_file, loaded_at
    FROM raw_events
)
