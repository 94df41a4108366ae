SELECT productId, sum(quantity)::BIGINT AS totalQuantity
FROM parsed_orders WHERE logged_at >= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY productId
