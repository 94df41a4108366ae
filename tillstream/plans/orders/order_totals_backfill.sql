SELECT productId, sum(quantity)::BIGINT AS totalQuantity FROM parsed_orders GROUP BY productId
