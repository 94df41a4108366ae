SELECT partition_no, offset_no, productId, quantity, seconds AS "timestamp" FROM parsed_orders
