WITH history AS (SELECT DISTINCT login, product_id FROM purchases),
scores AS (
    SELECT login, partner_id AS product_id, sum(together) AS points
    FROM history JOIN partners USING (product_id) GROUP BY login, partner_id
),
candidates AS (
    FROM (SELECT DISTINCT login FROM requests), basket_counts
    WHERE product_id IN (SELECT product_id FROM current_listings WHERE NOT blocked)
)
SELECT login,
    row_number() OVER (PARTITION BY login ORDER BY coalesce(points, 0) DESC, baskets DESC, product_id)::INT AS rank,
    product_id, coalesce(points, 0)::BIGINT AS score
FROM candidates ANTI JOIN history USING (login, product_id) LEFT JOIN scores USING (login, product_id)
QUALIFY rank <= 5
