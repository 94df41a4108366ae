SELECT 'products' AS index_name, doc_id, text AS source FROM indexed_products
UNION
SELECT 'orders', 'orders+' || partition_no || '+' || offset_no, text FROM parsed_orders WHERE readable
