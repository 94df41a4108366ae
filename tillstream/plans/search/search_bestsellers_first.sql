SELECT query_text,
    row_number() OVER (PARTITION BY query_text ORDER BY coalesce(sold, 0) DESC, product_id)::INT AS rank,
    product_id, name, price, coalesce(sold, 0)::BIGINT AS units
FROM (SELECT DISTINCT query_text, tokens, tokens[1] AS token FROM searches)
JOIN (SELECT *, unnest(list_distinct(name_tokens)) AS token FROM current_listings WHERE NOT blocked) USING (token)
LEFT JOIN (SELECT product_id, sum(quantity) AS sold FROM complete_orders GROUP BY ALL) USING (product_id)
WHERE list_has_all(name_tokens, tokens)
QUALIFY rank <= 10
