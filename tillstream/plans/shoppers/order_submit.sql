SELECT call_id, 'orders' AS topic, NULL::VARCHAR AS key, text AS value FROM submitted_orders
