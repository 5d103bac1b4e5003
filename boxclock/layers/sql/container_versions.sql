-- The container history, found by following one real change after another.
WITH RECURSIVE opened AS (
    SELECT container_no, effective_date AS valid_from, container_type, owner_type FROM staged_containers
    UNION ALL
    SELECT c.container_no, min(c.effective_date), arg_min(c.container_type, c.effective_date),
           arg_min(c.owner_type, c.effective_date)
    FROM opened v
    JOIN staged_changes c ON c.container_no = v.container_no AND c.effective_date > v.valid_from
    WHERE (c.container_type, c.owner_type) <> (v.container_type, v.owner_type)
    GROUP BY c.container_no
)
SELECT *, lead(valid_from) OVER (PARTITION BY container_no ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current
FROM opened
UNION ALL
SELECT 'UNKNOWN', DATE '1900-01-01', 'UNKNOWN', 'UNKNOWN', NULL, true
