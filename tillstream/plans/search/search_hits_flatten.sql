SELECT call_id, position, hit ->> '_id' AS doc_id, try_cast((hit -> '_score')::VARCHAR AS DOUBLE) AS score,
    id AS product_id, name, category, price, description
FROM response_hits LEFT JOIN parsed ON text = (hit -> '_source')::VARCHAR
