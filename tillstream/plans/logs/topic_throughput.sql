SELECT topic, hour_start, count(*) AS records, count(*) - count(payload) AS null_payloads,
    sum(bytes)::BIGINT AS payload_bytes, max(bytes) AS largest_payload,
    first(partition_no ORDER BY in_partition DESC, partition_no) AS busiest_partition,
    max(in_partition) / count(*) AS busiest_share
FROM (
    SELECT *, coalesce(octet_length(payload), 0) AS bytes,
        to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
        count(*) OVER (PARTITION BY topic, hour_start, partition_no) AS in_partition
    FROM (SELECT DISTINCT * FROM all_logs)
)
GROUP BY topic, hour_start
