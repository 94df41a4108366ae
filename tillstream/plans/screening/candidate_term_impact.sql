WITH hits AS (
    SELECT term, product_id, count(*) OVER (PARTITION BY product_id) = 1 AS sole
    FROM current_listings JOIN proposed_terms ON contains(lowered, term) WHERE NOT blocked
)
SELECT term, count(product_id) AS products, count(*) FILTER (sole) AS sole_products,
    coalesce(sum(sold), 0)::BIGINT AS units
FROM proposed_terms LEFT JOIN hits USING (term)
LEFT JOIN (SELECT product_id, sum(quantity) AS sold FROM complete_orders GROUP BY ALL) USING (product_id)
GROUP BY term
