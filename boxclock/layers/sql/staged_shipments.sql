-- Per key the latest good row, and the greatest among rivals.
SELECT *
FROM good_shipments
QUALIFY row_number() OVER (
    PARTITION BY booking_ref
    ORDER BY loaded_at DESC, customer_id DESC, container_no DESC, voyage_no DESC,
             origin_port DESC, destination_port DESC
) = 1
