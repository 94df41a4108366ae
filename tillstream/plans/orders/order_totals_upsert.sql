SELECT productId, sum(quantity)::BIGINT AS totalQuantity,
    count(DISTINCT week) AS revision, max(week) AS last_week
FROM (SELECT *, date_trunc('week', timezone('UTC', logged_at))::DATE AS week FROM parsed_orders)
GROUP BY productId
