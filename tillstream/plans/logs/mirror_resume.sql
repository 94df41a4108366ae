SELECT DISTINCT partition_no, offset_no, logged_at, msg_key, payload
FROM order_log LEFT JOIN (
    SELECT topic, partition_no, last(next_offset ORDER BY committed_at, commit_id) AS saved
    FROM consumer_commits WHERE group_name = 'mirror' AND next_offset IS NOT NULL GROUP BY ALL
) USING (topic, partition_no)
WHERE saved IS NULL OR offset_no >= saved
