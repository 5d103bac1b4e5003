-- Tariff tiers with their overwrites.
WITH delivered AS (
    SELECT DISTINCT ON (charge_type, container_type, from_day, loaded_at) *, concat(to_day, '/', rate_usd) AS terms
    FROM good_tiers
    ORDER BY to_day DESC NULLS LAST, rate_usd DESC
), written AS (
    SELECT * FROM delivered
    QUALIFY terms IS DISTINCT FROM
            lag(terms) OVER (PARTITION BY charge_type, container_type, from_day ORDER BY loaded_at)
)
SELECT charge_type, container_type, from_day, arg_max_null(to_day, loaded_at) AS to_day,
       arg_max(rate_usd, loaded_at) AS rate_usd, max(loaded_at) AS updated_at, count(*) - 1 AS updates
FROM written
GROUP BY ALL
