SELECT partition_no, offset_no, product_id, ordered_at, quantity, price,
    (quantity * price::DECIMAL(21, 2))::DECIMAL(21, 2) AS amount
FROM listed_orders
