WITH weekly AS (
    SELECT date_trunc('week', timezone('UTC', logged_at))::DATE AS week, productId, sum(quantity) AS units
    FROM parsed_orders GROUP BY ALL
)
SELECT week_start, productId, sum(units)::BIGINT AS totalQuantity
FROM (SELECT DISTINCT week AS week_start FROM weekly) JOIN weekly ON week <= week_start
GROUP BY ALL
