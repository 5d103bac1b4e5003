-- Volume and time span by event type.
SELECT coalesce(event_type, 'ALL') AS event_type, count(*) AS events, count(DISTINCT date_key) AS distinct_days,
       min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM event_facts
GROUP BY ROLLUP (event_type)
