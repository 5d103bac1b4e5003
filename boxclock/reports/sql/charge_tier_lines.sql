-- Invoice lines, by counting the days that each tier covers.
SELECT container_no, cycle_no, charge_type, from_day, customer_id, min(accrual_date) AS first_date,
       max(accrual_date) AS last_date, count(*)::INTEGER AS tier_days, rate_usd, sum(rate_usd) AS line_usd
FROM charged_days JOIN staged_tiers USING (charge_type, container_type)
WHERE charge_usd > 0 AND day_no BETWEEN from_day AND coalesce(to_day, day_no)
GROUP BY ALL
