SELECT partition_no, offset_no,
    lag(partition_no) OVER twins AS earlier_partition_no, lag(offset_no) OVER twins AS earlier_offset_no,
    productId AS product_id, quantity
FROM (
    SELECT DISTINCT partition_no, offset_no, logged_at, payload, productId, quantity
    FROM parsed_orders WHERE readable
)
WINDOW twins AS (PARTITION BY payload ORDER BY logged_at, partition_no, offset_no)
QUALIFY logged_at <= lag(logged_at) OVER twins + INTERVAL 10 SECOND
