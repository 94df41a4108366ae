SELECT partition_no, offset_no, text AS value, version_then AS version_no
FROM judged_product_rows
WHERE NOT EXISTS (FROM list_terms t WHERE t.version_no = version_then AND contains(lowered, term))
