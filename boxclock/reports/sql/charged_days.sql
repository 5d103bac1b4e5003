-- Each charge once for every day on which it runs.
SELECT *, start_date + day_no - 1 AS accrual_date
FROM (SELECT *, unnest(generate_series(1, charge_days))::INTEGER AS day_no FROM cycle_charges)
