WITH RECURSIVE pauses AS (
    SELECT login, min(logged_at) AS opened_at FROM requests GROUP BY login
    UNION ALL
    SELECT login, min(logged_at) FROM pauses JOIN requests USING (login)
    WHERE logged_at >= opened_at + INTERVAL 60 SECOND GROUP BY login
)
SELECT partition_no, offset_no, login, logged_at, count(*) OVER (PARTITION BY login, opened_at) - 1 AS suppressed
FROM pauses JOIN requests USING (login)
WHERE logged_at >= opened_at AND logged_at < opened_at + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY login, opened_at ORDER BY logged_at, partition_no, offset_no) = 1
