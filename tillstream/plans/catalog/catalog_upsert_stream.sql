SELECT product_id, name, category, price, description, logged_at AS updated_at
FROM listings WHERE NOT blocked
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY logged_at DESC, partition_no DESC, offset_no DESC) = 1
