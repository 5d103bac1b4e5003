-- Every raw event with its reject reason, when the whole feed is one batch.
SELECT *,
       coalesce(flaw, CASE WHEN raw_id > min(raw_id) OVER (PARTITION BY event_id) THEN 'duplicate in batch' END)
           AS reject_reason
FROM cleaned_events
