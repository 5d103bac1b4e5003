-- The cleaned and typed rows of raw_voyage that can be staged.
SELECT *
FROM (
    SELECT upper(nullif(trim(voyage_no, ' '), '')) AS voyage_no,
           upper(nullif(trim(vessel_id, ' '), '')) AS vessel_id,
           upper(nullif(trim(origin_port, ' '), '')) AS origin_port,
           upper(nullif(trim(destination_port, ' '), '')) AS destination_port,
           CASE WHEN regexp_full_match(departure_ts, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
                     AND trim(departure_ts) >= '0001'
                THEN try_cast(trim(departure_ts) AS TIMESTAMP) END AS departure_ts,
           CASE WHEN regexp_full_match(arrival_ts, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
                     AND trim(arrival_ts) >= '0001'
                THEN try_cast(trim(arrival_ts) AS TIMESTAMP) END AS arrival_ts,
           loaded_at
    FROM raw_voyage
)
WHERE voyage_no <> 'UNKNOWN' AND COLUMNS(*) IS NOT NULL
