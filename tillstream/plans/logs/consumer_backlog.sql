WITH positions AS (
    SELECT group_name, topic, partition_no, max(committed_at) AS committed_at,
        last(next_offset ORDER BY committed_at, commit_id) AS next_offset
    FROM consumer_commits WHERE next_offset IS NOT NULL GROUP BY group_name, topic, partition_no
),
judged AS (
    SELECT *, next_offset IS NULL OR offset_no >= next_offset AS unread
    FROM (SELECT DISTINCT * FROM all_logs)
    JOIN (SELECT DISTINCT group_name, topic FROM consumer_commits) USING (topic)
    LEFT JOIN positions USING (group_name, topic, partition_no)
)
SELECT group_name, topic, partition_no, committed_at, next_offset,
    count(*) FILTER (unread) AS unread_records,
    coalesce(sum(octet_length(payload)) FILTER (unread), 0)::BIGINT AS unread_bytes,
    min(logged_at) FILTER (unread) AS oldest_unread_at
FROM judged GROUP BY ALL
