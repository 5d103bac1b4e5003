-- Each port's monthly charges against its nearest earlier month.
WITH monthly AS (
    SELECT port_code, year_month, sum(charge_usd) AS dd_usd,
           lag(sum(charge_usd)) OVER (PARTITION BY port_code ORDER BY year_month) AS prev_month_usd,
           dd_usd - prev_month_usd AS change_usd,
           (100 * abs(change_usd))::HUGEINT AS moved, nullif(100 * prev_month_usd, 0)::HUGEINT AS base
    FROM exposure_rows
    WHERE port_code <> 'UNKNOWN'
    GROUP BY port_code, year_month
)
SELECT * EXCLUDE (moved, base),
       sign(change_usd) * ((20 * 100 * moved + base) // (2 * base) * 0.1)::DECIMAL(18, 1) AS change_pct
FROM monthly
