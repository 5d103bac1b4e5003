-- Ports, customers and vessels with their overwrites; surrogate keys are left out.
WITH delivered AS (
    SELECT DISTINCT ON (dimension, business_key, loaded_at) *
    FROM (
        SELECT 'port', * FROM good_ports
        UNION ALL SELECT 'customer', * FROM good_customers
        UNION ALL SELECT 'vessel', * FROM good_vessels
    ) AS members(dimension, business_key, member_name, detail, loaded_at)
    ORDER BY member_name DESC, detail DESC
), written AS (
    SELECT * FROM delivered
    QUALIFY [member_name, detail] IS DISTINCT FROM
            lag([member_name, detail]) OVER (PARTITION BY dimension, business_key ORDER BY loaded_at)
)
SELECT dimension, business_key, arg_max(member_name, loaded_at) AS member_name, arg_max(detail, loaded_at) AS detail,
       max(loaded_at) AS updated_at, count(*) - 1 AS updates
FROM written
GROUP BY dimension, business_key
UNION ALL SELECT 'port', 'UNKNOWN', 'Unknown', 'XX', NULL, 0
UNION ALL SELECT 'customer', 'UNKNOWN', 'Unknown', 'Unknown', NULL, 0
UNION ALL SELECT 'vessel', 'UNKNOWN', 'Unknown', '0000000', NULL, 0
