-- Median days of closed charges, one column per container type.
SELECT port_code, charge_type, count(*) AS closed_charges,
       (median(charge_days) FILTER (container_type = '20DC'))::DECIMAL(12, 1) AS median_20dc,
       (median(charge_days) FILTER (container_type = '40DC'))::DECIMAL(12, 1) AS median_40dc,
       (median(charge_days) FILTER (container_type = '40HC'))::DECIMAL(12, 1) AS median_40hc,
       (median(charge_days) FILTER (container_type = '40RF'))::DECIMAL(12, 1) AS median_40rf
FROM cycle_charges
WHERE NOT is_open
GROUP BY port_code, charge_type
