SELECT partition_no, offset_no, text AS value
FROM product_records WHERE NOT EXISTS (FROM proposed_terms WHERE contains(lowered, term))
