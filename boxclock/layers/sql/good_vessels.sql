-- The cleaned and typed rows of raw_vessel that can be staged.
SELECT *
FROM (
    SELECT upper(nullif(trim(vessel_id, ' '), '')) AS vessel_id,
           nullif(trim(vessel_name, ' '), '') AS vessel_name,
           nullif(trim(imo_no, ' '), '') AS imo_no,
           loaded_at
    FROM raw_vessel
)
WHERE vessel_id <> 'UNKNOWN' AND COLUMNS(*) IS NOT NULL
