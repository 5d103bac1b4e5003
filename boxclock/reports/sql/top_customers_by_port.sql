-- The three highest-ranking names of each port.
SELECT port_code, customer_name, port_name,
       rank() OVER (PARTITION BY port_code ORDER BY sum(charge_usd) DESC)::INTEGER AS rnk,
       sum(charge_usd) AS dd_usd, count(*) AS charge_rows
FROM exposure_rows
WHERE port_code <> 'UNKNOWN'
GROUP BY port_code, port_name, customer_name
QUALIFY rnk <= 3
