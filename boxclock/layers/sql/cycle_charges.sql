-- Each clock with a tariff, priced tier by tier.
SELECT * EXCLUDE (as_of_date), as_of_date
FROM (
    SELECT c.*,
           (SELECT sum(t.rate_usd * greatest(least(t.to_day, c.charge_days) + 1 - greatest(t.from_day, 1), 0))
            FROM staged_tiers t
            WHERE t.charge_type = c.charge_type AND t.container_type = c.container_type)::DECIMAL(12, 2) AS charge_usd
    FROM cycle_clocks c
)
WHERE charge_usd IS NOT NULL
