SELECT to_timestamp(floor(epoch(ordered_at) / 3600) * 3600) AS hour_start, product_id,
    count(*) AS order_count, sum(quantity)::BIGINT AS units
FROM complete_orders GROUP BY ALL
