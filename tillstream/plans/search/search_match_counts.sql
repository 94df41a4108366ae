SELECT query_text, searches,
    count(DISTINCT doc_id) FILTER (NOT blocked) AS hits, count(DISTINCT doc_id) FILTER (blocked) AS blocked_hits
FROM (SELECT query_text, count(*) AS searches FROM searches GROUP BY ALL)
LEFT JOIN query_words USING (query_text)
LEFT JOIN (SELECT doc_id, blocked, unnest(name_tokens) AS token FROM product_records) USING (token)
GROUP BY ALL
