-- The day in the name of each well-named event file.
SELECT DISTINCT source_file,
       CASE WHEN regexp_full_match(source_file, 'events_\d{4}-\d\d-\d\d\.csv') AND source_file >= 'events_0001'
            THEN try_cast(source_file[8:17] AS DATE) END AS file_day
FROM raw_container_event
