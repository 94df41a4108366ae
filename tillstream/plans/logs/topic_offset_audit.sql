SELECT topic, partition_no, count(*) AS records, sum(deliveries - 1)::BIGINT AS replays,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset, count(*) FILTER (step > 1) AS gaps,
    coalesce(max(step) - 1, 0) AS longest_gap, count(*) FILTER (logged_at < latest) AS out_of_order
FROM (
    SELECT *, offset_no - lag(offset_no) OVER log AS step, max(logged_at) OVER log AS latest
    FROM (SELECT topic, partition_no, offset_no, logged_at, count(*) AS deliveries FROM all_logs GROUP BY ALL)
    WINDOW log AS (PARTITION BY topic, partition_no ORDER BY offset_no)
)
GROUP BY topic, partition_no
