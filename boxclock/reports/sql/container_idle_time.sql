-- Days from a gate-in to a load that directly follows it.
WITH periods AS (
    SELECT port_code,
           epoch(date_trunc('minute', lead(event_ts) OVER moves) - date_trunc('minute', event_ts))::BIGINT // 60 AS idle
    FROM event_facts
    WHERE container_no <> 'UNKNOWN'
    WINDOW moves AS (PARTITION BY container_no ORDER BY event_ts, event_id)
    QUALIFY event_type = 'GTIN' AND lead(event_type) OVER moves = 'LOAD'
)
SELECT coalesce(port_code, 'ALL') AS port_code, grouping(port_code) = 1 AS is_total, count(*) AS idle_periods,
       ((200 * sum(idle) + 1440 * nullif(count(*), 0)) // (2 * 1440 * nullif(count(*), 0)) * 0.01)::DECIMAL(10, 2)
           AS avg_idle_days,
       ((200 * max(idle) + 1440) // (2 * 1440) * 0.01)::DECIMAL(10, 2) AS max_idle_days
FROM periods
GROUP BY ROLLUP (port_code)
