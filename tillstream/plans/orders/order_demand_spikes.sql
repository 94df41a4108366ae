SELECT product_id, log_date, order_count, earlier / 7 AS baseline
FROM (
    SELECT *, coalesce(sum(order_count) OVER (
        PARTITION BY product_id ORDER BY log_date
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS earlier
    FROM (SELECT product_id, log_date, count(*) AS order_count FROM complete_orders GROUP BY ALL)
)
WHERE order_count >= 10 AND 7 * order_count >= 5 * earlier
    AND log_date >= (SELECT min(log_date) + 7 FROM complete_orders)
