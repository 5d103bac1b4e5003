-- What each of four fact loads reads and leaves.
WITH arrivals AS (
    SELECT f.event_ts, loaded_at, 'UNKNOWN' IN (f.container_no, f.port_code, customer_id, vessel_id) AS is_unresolved,
           1 + (loaded_at >= '2026-03-01')::INTEGER + (loaded_at >= '2026-06-02')::INTEGER AS read_in
    FROM event_facts f JOIN staged_events USING (event_id)
), runs AS (
    SELECT run_no, (SELECT max(event_ts) FROM arrivals WHERE read_in < run_no) AS latest_before
    FROM (VALUES (1), (2), (3), (4)) AS numbers(run_no)
)
SELECT run_no, count(*) FILTER (read_in = run_no) AS rows_read, rows_read AS rows_inserted,
       count(*) FILTER (read_in = run_no AND event_ts < latest_before) AS late_rows, max(loaded_at) AS watermark_ts,
       count(read_in) AS fact_rows, count(*) FILTER (is_unresolved) AS unresolved_rows
FROM runs LEFT JOIN arrivals ON read_in <= run_no
GROUP BY run_no
