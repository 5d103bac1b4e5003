-- Running charges of the five largest names.
WITH monthly AS (
    SELECT customer_name, year_month, sum(charge_usd) AS month_usd,
           sum(sum(charge_usd)) OVER (PARTITION BY customer_name ORDER BY year_month) AS running_usd,
           (100 * running_usd)::HUGEINT AS part, nullif(100 * total_usd, 0)::HUGEINT AS whole
    FROM exposure_rows JOIN top_customers_overall USING (customer_name)
    WHERE list_position <= 5
    GROUP BY customer_name, year_month, total_usd
)
SELECT * EXCLUDE (part, whole), ((20 * 100 * part + whole) // (2 * whole) * 0.1)::DECIMAL(5, 1) AS pct_of_customer_total
FROM monthly
