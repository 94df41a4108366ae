SELECT CASE grouping(category, week_start) WHEN 0 THEN 'week' WHEN 1 THEN 'category' ELSE 'total' END AS grain,
    category, week_start, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    count(DISTINCT product_id) AS products, count(*) - count(price) AS unpriced,
    coalesce(sum(quantity * price::DECIMAL(21, 2)), 0)::DECIMAL(38, 2) AS revenue
FROM (SELECT *, date_trunc('week', order_date)::DATE AS week_start FROM listed_orders)
GROUP BY ROLLUP (category, week_start) HAVING count(*) > 0
