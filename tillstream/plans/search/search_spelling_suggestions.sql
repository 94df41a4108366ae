-- DuckDB's levenshtein counts bytes, so single edits are spelt out on characters here.
WITH known AS (SELECT token AS word, count(DISTINCT doc_id) AS docs FROM name_words GROUP BY token),
unknown AS (
    SELECT token, count(*) AS searches
    FROM (SELECT unnest(list_distinct(tokens)) AS token FROM searches)
    WHERE length(token) >= 4 AND token NOT IN (SELECT word FROM known) GROUP BY token
),
cut_words AS (
    SELECT word, n, word[:n - 1] || word[n + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS n FROM known)
),
cut_tokens AS (
    SELECT token, n, token[:n - 1] || token[n + 1:] AS rest
    FROM (SELECT token, unnest(generate_series(1, length(token))) AS n FROM unknown)
),
neighbours AS (
    SELECT token, word FROM cut_tokens JOIN cut_words USING (n, rest)
    UNION SELECT token, word FROM cut_tokens JOIN known ON rest = word
    UNION SELECT token, word FROM unknown JOIN cut_words ON rest = token
)
SELECT token, searches, word AS suggestion, docs AS suggestion_docs
FROM unknown LEFT JOIN neighbours USING (token) LEFT JOIN known USING (word)
QUALIFY row_number() OVER (PARTITION BY token ORDER BY docs DESC, word) = 1
