SELECT partition_no, offset_no, (SELECT text FROM decoded WHERE bytes = msg_key) AS key, text AS value
FROM judged_product_rows WHERE NOT blocked
