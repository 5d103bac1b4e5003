-- The cleaned and typed rows of raw_container_change that can be staged.
SELECT *
FROM (
    SELECT upper(nullif(trim(container_no, ' '), '')) AS container_no,
           upper(nullif(trim(container_type, ' '), '')) AS container_type,
           upper(nullif(trim(owner_type, ' '), '')) AS owner_type,
           CASE WHEN regexp_full_match(effective_date, ' *\d{4}-\d\d-\d\d *') AND trim(effective_date) >= '0001'
                THEN try_cast(trim(effective_date) AS DATE) END AS effective_date,
           loaded_at
    FROM raw_container_change
)
WHERE container_no <> 'UNKNOWN' AND COLUMNS(*) IS NOT NULL
