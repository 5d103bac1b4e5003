-- The container history, found by following one real change after another, snapshot by snapshot.
WITH RECURSIVE snapshot_changes AS (
    SELECT DISTINCT ON (loaded_at, container_no, effective_date) *
    FROM good_changes
    ORDER BY container_type DESC, owner_type DESC
), opened AS (
    SELECT container_no, effective_date AS valid_from, 1 AS version_no, container_type, owner_type,
           NULL::TIMESTAMP AS applied_at
    FROM staged_containers
    UNION ALL
    SELECT c.container_no, c.effective_date, v.version_no + 1, c.container_type, c.owner_type, c.loaded_at
    FROM opened v
    JOIN snapshot_changes c ON c.container_no = v.container_no AND c.effective_date > v.valid_from
    WHERE c.loaded_at >= coalesce(v.applied_at, c.loaded_at)
      AND (c.container_type, c.owner_type) <> (v.container_type, v.owner_type)
    QUALIFY row_number() OVER (PARTITION BY c.container_no ORDER BY c.loaded_at, c.effective_date) = 1
)
SELECT * EXCLUDE (applied_at), lead(valid_from) OVER (PARTITION BY container_no ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, applied_at
FROM opened
