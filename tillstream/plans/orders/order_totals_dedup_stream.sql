SELECT productId, sum(quantity)::BIGINT AS totalQuantity, count(*) AS records
FROM (SELECT DISTINCT partition_no, offset_no, productId, quantity FROM parsed_orders)
GROUP BY productId
