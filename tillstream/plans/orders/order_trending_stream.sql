SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY order_count DESC, product_id)::INT AS rank,
    product_id, order_count, units
FROM (
    SELECT to_timestamp((floor(epoch(ordered_at) / 21600) - back) * 21600) AS window_start, product_id,
        count(*) AS order_count, sum(quantity)::BIGINT AS units
    FROM (SELECT *, unnest(range(4)) AS back FROM complete_orders) GROUP BY ALL
)
QUALIFY rank <= 10
