SELECT topic, partition_no, count(*) AS row_count, count(DISTINCT offset_no) AS records,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) - count(payload) AS null_payloads,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT * REPLACE ('products_raw' AS topic) FROM product_log
    UNION ALL SELECT * REPLACE ('orders' AS topic) FROM order_log
)
GROUP BY topic, partition_no
