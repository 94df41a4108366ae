WITH waits AS (
    SELECT group_name, topic, timezone('UTC', logged_at)::DATE AS log_date,
        (
            SELECT min(epoch_us(committed_at)) FROM consumer_commits c
            WHERE c.group_name = g.group_name AND c.topic = r.topic
                AND c.partition_no = r.partition_no AND c.next_offset > r.offset_no
        ) - epoch_us(logged_at) AS wait_micros
    FROM (SELECT DISTINCT topic, partition_no, offset_no, logged_at FROM all_logs) r
    JOIN (SELECT DISTINCT group_name, topic FROM consumer_commits) g USING (topic)
)
SELECT group_name, topic, log_date, count(*) AS records,
    count(*) - count(wait_micros) AS unread_records,
    count(*) FILTER (wait_micros > 3600e6) AS slow_records,
    avg(wait_micros / 1e6) AS mean_wait_seconds, max(wait_micros / 1e6) AS longest_wait_seconds
FROM waits GROUP BY ALL
