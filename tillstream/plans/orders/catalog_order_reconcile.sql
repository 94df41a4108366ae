SELECT product_id,
    CASE
        WHEN first_listed_at IS NULL THEN 'never_listed'
        WHEN first_ordered_at IS NULL THEN 'never_ordered'
        WHEN first_ordered_at < first_listed_at THEN 'ordered_early'
        ELSE 'ok'
    END AS status,
    coalesce(order_count, 0) AS order_count, coalesce(units, 0) AS units, first_listed_at, first_ordered_at
FROM (
    SELECT product_id, count(*) AS order_count, sum(quantity)::BIGINT AS units, min(ordered_at) AS first_ordered_at
    FROM complete_orders GROUP BY ALL
) FULL JOIN (SELECT product_id, min(logged_at) AS first_listed_at FROM listings GROUP BY ALL) USING (product_id)
