SELECT partition_no, offset_no, product_id, name, list(term ORDER BY term) AS terms
FROM product_records JOIN newest_terms ON contains(lowered, term) GROUP BY ALL
