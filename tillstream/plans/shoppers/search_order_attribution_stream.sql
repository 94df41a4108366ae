SELECT p.call_id, p.product_id, s.call_id AS search_call_id, s.query_text
FROM purchases p LEFT JOIN searches s ON s.terminal_id = p.terminal_id
    AND (s.called_at, s.call_id) < (p.called_at, p.call_id)
    AND s.called_at >= p.called_at - INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY p.call_id ORDER BY s.called_at DESC, s.call_id DESC) = 1
