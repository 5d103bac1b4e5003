-- The calendar of the months with exposure.
SELECT * EXCLUDE (week_of_year) REPLACE (is_weekend::INTEGER AS is_weekend)
FROM calendar_days
WHERE date_key > 0
  AND year_month >= (SELECT strftime(min(start_date), '%Y-%m') FROM cycle_charges)
  AND year_month <= (SELECT strftime(max(as_of_date), '%Y-%m') FROM cycle_charges)
