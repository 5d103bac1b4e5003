-- The feed that is loaded.
SELECT * FROM raw_container_event
