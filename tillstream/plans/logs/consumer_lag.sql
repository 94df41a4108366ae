SELECT commit_id, group_name, c.topic, c.partition_no, end_offset,
    CASE WHEN end_offset < next_offset THEN 0 ELSE end_offset - next_offset END AS offsets_behind,
    coalesce(next_offset < lag(next_offset) OVER (
        PARTITION BY group_name, c.topic, c.partition_no ORDER BY committed_at, commit_id
    ), false) AS rewound
FROM consumer_commits c ASOF LEFT JOIN (
    SELECT topic, partition_no, logged_at,
        1 + max(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY logged_at) AS end_offset
    FROM all_logs
) l ON l.topic = c.topic AND l.partition_no = c.partition_no AND committed_at >= logged_at
WHERE next_offset IS NOT NULL
