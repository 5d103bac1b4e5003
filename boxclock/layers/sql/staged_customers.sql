-- Per key the latest good row, and the greatest among rivals.
SELECT *
FROM good_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY loaded_at DESC, customer_name DESC, segment DESC
) = 1
