-- Cleaned events with the batch in which they arrive.
SELECT *, 1 + (loaded_at >= '2026-03-01')::INTEGER + (loaded_at >= '2026-06-02')::INTEGER AS batch_no
FROM cleaned_events
