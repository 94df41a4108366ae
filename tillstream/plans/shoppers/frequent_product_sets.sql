WITH RECURSIVE subsets AS (
    SELECT basket, [product_id] AS products, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items
    UNION ALL
    SELECT basket, products || [product_id], count(*) OVER (PARTITION BY products, product_id)
    FROM subsets JOIN basket_items USING (basket)
    WHERE baskets >= 3 AND product_id > products[-1] AND len(products) < 4
)
SELECT DISTINCT products, baskets, baskets / (SELECT count(DISTINCT basket) FROM basket_items) AS support
FROM subsets WHERE len(products) >= 2 AND baskets >= 3
