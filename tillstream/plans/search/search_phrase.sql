SELECT query_text, doc_id, product_id, count(*)::INT AS occurrences, min(position) AS first_position
FROM (SELECT DISTINCT query_text, tokens, tokens[1] AS token FROM searches WHERE query_text LIKE '"%"')
JOIN name_words USING (token) JOIN indexed_products USING (doc_id)
WHERE name_tokens[position + 1:position + len(tokens)] = tokens
GROUP BY ALL
