-- The size of each dimension.
SELECT 'date' AS dimension, count(*) AS row_count, 0::BIGINT AS closed_rows, 1::BIGINT AS unknown_members,
       0::BIGINT AS changed_on_rerun
FROM calendar_days
UNION ALL SELECT 'port', count(*) + 1, 0, 1, 0 FROM staged_ports
UNION ALL SELECT 'customer', count(*) + 1, 0, 1, 0 FROM staged_customers
UNION ALL SELECT 'vessel', count(*) + 1, 0, 1, 0 FROM staged_vessels
UNION ALL SELECT 'tariff_tier', count(*), 0, 0, 0 FROM staged_tiers
UNION ALL SELECT 'container', count(*), count(valid_to), 1, 0 FROM container_versions
