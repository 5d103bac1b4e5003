-- Charges by type.
SELECT charge_type, count(*) AS cycles, count(*) FILTER (is_open) AS still_open,
       count(*) FILTER (charge_usd > 0) AS over_free_time, sum(charge_usd) AS total_usd,
       ((200 * sum(charge_days) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS avg_days,
       min(charge_days) AS min_days, max(charge_days) AS max_days, as_of_date
FROM cycle_charges
GROUP BY charge_type, as_of_date
