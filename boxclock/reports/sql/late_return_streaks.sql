-- Three or more consecutive months of mostly late returns.
WITH late_months AS (
    SELECT customer_id, customer_name, date_trunc('month', start_date) AS first_day,
           avg((charge_days > 7)::INTEGER) AS share
    FROM exposure_rows
    WHERE charge_type = 'DETENTION' AND is_open = 0
    GROUP BY ALL
    HAVING count(*) >= 10 AND share >= 0.75
), starts AS (
    SELECT m.customer_id, m.first_day AS streak_start
    FROM late_months m
    ANTI JOIN late_months p ON p.customer_id = m.customer_id AND p.first_day + INTERVAL 1 MONTH = m.first_day
)
SELECT m.customer_id, strftime(streak_start, '%Y-%m') AS from_month, customer_name,
       strftime(max(first_day), '%Y-%m') AS to_month, count(*)::INTEGER AS consecutive_months,
       round((100 * avg(share))::DECIMAL(14, 10), 1) AS avg_pct_over_free_time
FROM late_months m ASOF JOIN starts s ON s.customer_id = m.customer_id AND m.first_day >= s.streak_start
GROUP BY m.customer_id, streak_start, customer_name
HAVING count(*) >= 3
