WITH marked AS (
    SELECT *, called_at > lag(called_at) OVER (PARTITION BY terminal_id ORDER BY called_at) + INTERVAL 30 MINUTE AS opens
    FROM client_calls WHERE terminal_id IS NOT NULL
)
SELECT terminal_id, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS calls,
    count(*) FILTER (command = 'search') AS search_calls,
    count(*) FILTER (command = 'recommend') AS recommend_calls,
    count(*) FILTER (command = 'order') AS order_calls
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY terminal_id ORDER BY called_at) AS session_no FROM marked)
GROUP BY terminal_id, session_no
