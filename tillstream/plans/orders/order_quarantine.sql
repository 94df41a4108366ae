SELECT DISTINCT partition_no, offset_no, logged_at, payload,
    CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN readable IS NULL THEN 'unreadable'
        WHEN coalesce(productId, '') = '' THEN 'no_product'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN coalesce(seconds, -1) NOT BETWEEN 0 AND 4102444799 THEN 'bad_time'
    END AS reason
FROM parsed_orders WHERE reason IS NOT NULL
