WITH passed AS (
    FROM file_lines LEFT JOIN parsed USING (text)
    WHERE NOT EXISTS (FROM newest_terms WHERE contains(lower(text), term))
), ordered AS (FROM submitted_orders LEFT JOIN parsed USING (text))
SELECT 'products_raw' AS output_name, count(*) AS records FROM file_lines
UNION ALL SELECT 'products', count(*) FROM passed
UNION ALL SELECT 'orders', count(*) FROM ordered
UNION ALL SELECT 'recommendations', count(*) FROM client_calls WHERE command = 'recommend'
UNION ALL SELECT 'order_stats', count(*) FROM (SELECT DISTINCT productId FROM ordered)
UNION ALL SELECT 'index_products', count(readable) FROM passed
UNION ALL SELECT 'index_orders', count(readable) FROM ordered
UNION ALL SELECT 'mirror_products', count(*) FROM passed
UNION ALL SELECT 'mirror_orders', count(*) FROM ordered
