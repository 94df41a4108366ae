SELECT productId, sum(quantity)::BIGINT AS totalQuantity
FROM submitted_orders LEFT JOIN parsed USING (text) GROUP BY productId
