SELECT call_id, 'recommendations' AS topic, NULL::VARCHAR AS key,
    '{"user":' || to_json(coalesce(arg1, '')) || ',"action":"recommendation_request"}' AS value
FROM client_calls WHERE command = 'recommend'
