SELECT query_text,
    row_number() OVER (PARTITION BY query_text ORDER BY round(score, 6) DESC, doc_id)::INT AS rank,
    doc_id, product_id, score
FROM (SELECT query_text, doc_id, max(score) AS score FROM field_scores GROUP BY ALL)
JOIN indexed_products USING (doc_id)
QUALIFY rank <= 10
