SELECT position, count(*) AS shown, count(*) FILTER (bought) AS converted, converted / shown AS rate
FROM (
    SELECT position, EXISTS (
        FROM purchases p
        WHERE p.terminal_id = c.terminal_id AND p.product_id = id
            AND (p.called_at, p.call_id) > (c.called_at, c.call_id)
            AND p.called_at <= c.called_at + INTERVAL 30 MINUTE
    ) AS bought
    FROM response_hits JOIN parsed ON text = (hit -> '_source')::VARCHAR JOIN client_calls c USING (call_id)
    WHERE id <> '' AND c.terminal_id IS NOT NULL
)
GROUP BY position
