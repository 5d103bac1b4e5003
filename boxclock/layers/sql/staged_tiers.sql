-- Per key the latest good row, and the greatest among rivals.
SELECT *
FROM good_tiers
QUALIFY row_number() OVER (
    PARTITION BY charge_type, container_type, from_day
    ORDER BY loaded_at DESC, to_day DESC NULLS LAST, rate_usd DESC
) = 1
