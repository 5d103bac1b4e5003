-- The Kaplan-Meier curve of each tariff.
SELECT *,
       product(1 - ended / at_risk) OVER (PARTITION BY charge_type, container_type ORDER BY day_no) AS share_remaining
FROM (
    SELECT charge_type, container_type, day_no,
           count(*) FILTER (charge_days >= day_no) AS at_risk,
           count(*) FILTER (charge_days = day_no AND NOT is_open) AS ended,
           count(*) FILTER (charge_days = day_no AND is_open) AS still_open
    FROM (SELECT DISTINCT charge_type, container_type, charge_days AS day_no FROM cycle_charges)
    JOIN cycle_charges USING (charge_type, container_type)
    GROUP BY ALL
)
