SELECT week_start, category,
    row_number() OVER (PARTITION BY week_start, category ORDER BY units DESC, product_id)::INT AS rank,
    product_id, name, units
FROM (
    SELECT date_trunc('week', order_date)::DATE AS week_start, product_id, sum(quantity)::BIGINT AS units
    FROM complete_orders GROUP BY ALL
) JOIN current_listings USING (product_id)
WHERE units > 0 AND category <> ''
QUALIFY rank <= 10
