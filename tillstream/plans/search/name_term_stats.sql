SELECT token, count(DISTINCT doc_id) AS docs, count(*) AS occurrences, total_docs, mean_length,
    ln(1 + (total_docs - docs + 0.5) / (docs + 0.5)) AS idf
FROM name_words, (
    SELECT count(DISTINCT doc_id) AS total_docs, count(*) / count(DISTINCT doc_id) AS mean_length FROM name_words
)
GROUP BY token, total_docs, mean_length
