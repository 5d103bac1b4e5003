-- Per key the latest good row, and the greatest among rivals.
SELECT *
FROM good_changes
QUALIFY row_number() OVER (
    PARTITION BY container_no, effective_date
    ORDER BY loaded_at DESC, container_type DESC, owner_type DESC
) = 1
