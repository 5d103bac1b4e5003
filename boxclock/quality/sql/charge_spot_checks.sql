-- One real charge per test case, beside the sum of its daily rates.
WITH cases(charge_type, container_type, charge_days) AS (
    VALUES ('DEMURRAGE', '20DC', 12), ('DEMURRAGE', '40HC', 8), ('DETENTION', '40RF', 20)
), expected AS (
    SELECT charge_type, container_type, charge_days,
           sum(if(day_no BETWEEN from_day AND coalesce(to_day, day_no), rate_usd, 0)) AS expected_usd
    FROM (SELECT *, unnest(generate_series(1, charge_days)) AS day_no FROM cases)
    JOIN staged_tiers USING (charge_type, container_type)
    GROUP BY ALL
)
SELECT charge_type, container_type, charge_days, expected_usd, count(*) OVER alike AS matching_charges,
       container_no, cycle_no, charge_usd, if(charge_usd = expected_usd, 'PASS', 'FAIL') AS result
FROM expected JOIN cycle_charges USING (charge_type, container_type, charge_days)
WINDOW alike AS (PARTITION BY charge_type, container_type, charge_days)
QUALIFY row_number() OVER (alike ORDER BY container_no, cycle_no) = 1
