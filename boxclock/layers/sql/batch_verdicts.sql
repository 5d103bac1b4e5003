-- Every raw event with its reject reason, when each batch is judged after the ones before it.
WITH ranked AS (
    SELECT *, raw_id = min(raw_id) OVER (PARTITION BY event_id, batch_no) AS is_first FROM batched_events
)
SELECT *,
       CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN NOT is_first THEN 'duplicate in batch'
            WHEN batch_no > min(batch_no) FILTER (is_first AND flaw IS NULL) OVER (PARTITION BY event_id)
                THEN 'duplicate of loaded event'
       END AS reject_reason
FROM ranked
