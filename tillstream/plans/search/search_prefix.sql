SELECT query_text,
    (SELECT count(DISTINCT doc_id) FROM name_words WHERE starts_with(token, beginning)) AS hits,
    coalesce((
        SELECT list(token ORDER BY docs DESC, token)[:5]
        FROM (SELECT token, count(DISTINCT doc_id) AS docs FROM name_words GROUP BY token)
        WHERE starts_with(token, beginning)
    ), []) AS completions
FROM (SELECT DISTINCT query_text, tokens[1] AS beginning FROM searches WHERE lower(query_text) = tokens[1] || '*')
