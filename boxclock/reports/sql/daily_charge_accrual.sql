-- Accruals, by pricing every day of every charge.
SELECT accrual_date, port_code, charge_type, count(*) AS running_charges,
       count(*) FILTER (earned > 0) AS billable_charges, sum(earned) AS accrued_usd
FROM (
    SELECT d.*,
           (SELECT coalesce(sum(rate_usd), 0)
            FROM staged_tiers t
            WHERE t.charge_type = d.charge_type AND t.container_type = d.container_type
              AND d.day_no BETWEEN t.from_day AND coalesce(t.to_day, d.day_no)) AS earned
    FROM charged_days d
)
GROUP BY ALL
