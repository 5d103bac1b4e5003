-- The cleaned and typed rows of raw_tariff_tier that can be staged.
SELECT *
FROM (
    SELECT upper(nullif(trim(charge_type, ' '), '')) AS charge_type,
           upper(nullif(trim(container_type, ' '), '')) AS container_type,
           CASE WHEN regexp_full_match(from_day, ' *\d{1,9} *')
                THEN try_cast(trim(from_day) AS INTEGER) END AS from_day,
           CASE WHEN regexp_full_match(to_day, ' *\d{1,9} *')
                THEN try_cast(trim(to_day) AS INTEGER) END AS to_day,
           CASE WHEN regexp_full_match(rate_usd, ' *\d{1,8}(\.\d\d?)? *')
                THEN try_cast(trim(rate_usd) AS DECIMAL(10, 2)) END AS rate_usd,
           loaded_at
    FROM raw_tariff_tier
)
WHERE charge_type <> 'UNKNOWN' AND COLUMNS(* EXCLUDE (to_day)) IS NOT NULL
