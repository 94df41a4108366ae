SELECT order_date, partition_no, offset_no, product_id, quantity, ordered_at, logged_at
FROM complete_orders
