-- The cleaned and typed rows of raw_shipment that can be staged.
SELECT *
FROM (
    SELECT upper(nullif(trim(booking_ref, ' '), '')) AS booking_ref,
           upper(nullif(trim(customer_id, ' '), '')) AS customer_id,
           upper(nullif(trim(container_no, ' '), '')) AS container_no,
           upper(nullif(trim(voyage_no, ' '), '')) AS voyage_no,
           upper(nullif(trim(origin_port, ' '), '')) AS origin_port,
           upper(nullif(trim(destination_port, ' '), '')) AS destination_port,
           loaded_at
    FROM raw_shipment
)
WHERE booking_ref <> 'UNKNOWN' AND COLUMNS(*) IS NOT NULL
