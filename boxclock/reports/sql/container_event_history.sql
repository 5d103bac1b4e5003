-- The numbered facts of containers with several versions.
SELECT event_id, container_no, row_number() OVER (PARTITION BY container_no ORDER BY event_ts, event_id) AS event_no,
       event_type, event_ts, v.container_type, v.owner_type, valid_from, valid_to
FROM event_facts JOIN container_versions v USING (container_no, valid_from)
WHERE container_no IN (SELECT container_no FROM container_versions GROUP BY container_no HAVING count(*) > 1)
