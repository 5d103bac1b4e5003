-- The planned days, other days with events, and the unknown member.
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date, day(d)::INTEGER AS day_of_month,
       dayname(d) AS day_name, isodow(d) > 5 AS is_weekend, week(d)::INTEGER AS week_of_year,
       month(d)::INTEGER AS month_no, monthname(d) AS month_name, strftime(d, '%Y-%m') AS year_month,
       quarter(d)::INTEGER AS quarter_no, year(d)::INTEGER AS year_no
FROM (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2027-12-31', INTERVAL 1 DAY))::DATE AS d
    UNION
    SELECT event_ts::DATE FROM staged_events
)
UNION ALL
SELECT -1, DATE '1900-01-01', 1, 'Unknown', false, 1, 1, 'Unknown', '1900-01', 1, 1900
