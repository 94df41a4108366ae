SELECT 'orders' AS topic, partition_no, offset_no, logged_at, msg_key, payload, headers FROM order_log
UNION ALL
SELECT 'products', partition_no, offset_no, logged_at, msg_key, payload, headers
FROM judged_product_rows WHERE NOT blocked
