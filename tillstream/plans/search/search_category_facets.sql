SELECT query_text, category, count(DISTINCT doc_id) AS hits, min(price) AS min_price, max(price) AS max_price
FROM query_words JOIN name_words USING (token) JOIN indexed_products USING (doc_id) GROUP BY ALL
