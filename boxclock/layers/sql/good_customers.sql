-- The cleaned and typed rows of raw_customer that can be staged.
SELECT *
FROM (
    SELECT upper(nullif(trim(customer_id, ' '), '')) AS customer_id,
           nullif(trim(customer_name, ' '), '') AS customer_name,
           nullif(trim(segment, ' '), '') AS segment,
           loaded_at
    FROM raw_customer
)
WHERE customer_id <> 'UNKNOWN' AND COLUMNS(*) IS NOT NULL
