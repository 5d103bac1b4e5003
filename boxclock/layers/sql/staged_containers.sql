-- Per key the latest good row, and the greatest among rivals.
SELECT *
FROM good_containers
QUALIFY row_number() OVER (
    PARTITION BY container_no
    ORDER BY loaded_at DESC, container_type DESC, owner_type DESC, effective_date DESC
) = 1
