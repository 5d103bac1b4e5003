-- The cleaned and typed rows of raw_port that can be staged.
SELECT *
FROM (
    SELECT upper(nullif(trim(port_code, ' '), '')) AS port_code,
           nullif(trim(port_name, ' '), '') AS port_name,
           upper(nullif(trim(country, ' '), '')) AS country,
           loaded_at
    FROM raw_port
)
WHERE port_code <> 'UNKNOWN' AND COLUMNS(*) IS NOT NULL
