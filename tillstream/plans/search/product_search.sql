SELECT query_text,
    row_number() OVER (PARTITION BY query_text ORDER BY round(score, 6) DESC, doc_id)::INT AS rank,
    doc_id, product_id, name, score
FROM field_scores JOIN indexed_products USING (doc_id) WHERE field = 'name'
QUALIFY rank <= 10
