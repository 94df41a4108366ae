SELECT token, doc_id, count(*)::INT AS frequency, list(position ORDER BY position) AS positions, name_length
FROM name_words GROUP BY ALL
