SELECT o.partition_no, o.offset_no, o.productId AS product_id, o.quantity, l.name, l.category, l.price,
    CASE WHEN l.product_id IS NULL THEN 'unknown' WHEN l.blocked THEN 'banned' ELSE 'on_sale' END AS status
FROM parsed_orders o LEFT JOIN current_listings l ON l.product_id = o.productId
WHERE o.productId <> ''
