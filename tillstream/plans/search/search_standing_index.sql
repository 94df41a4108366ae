WITH asked AS (
    SELECT DISTINCT date_trunc('week', timezone('UTC', called_at))::DATE AS week_start, query_text,
        unnest(tokens) AS token
    FROM searches
), standing AS (
    SELECT week_start, doc_id, text, name_tokens, len(name_tokens) AS dl,
        count(*) OVER week AS docs, avg(len(name_tokens)) OVER week AS avgdl
    FROM (SELECT DISTINCT week_start FROM asked)
    JOIN indexed_products ON timezone('UTC', logged_at) < week_start + 7 AND len(name_tokens) > 0
    WINDOW week AS (PARTITION BY week_start)
), counted AS (
    SELECT week_start, doc_id, token, count(*) AS f, count(*) OVER (PARTITION BY week_start, token)::DOUBLE AS n
    FROM (SELECT week_start, doc_id, unnest(name_tokens) AS token FROM standing)
    GROUP BY week_start, doc_id, token
), scored AS (
    SELECT week_start, query_text, doc_id, text AS source,
        sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM asked JOIN counted USING (week_start, token) JOIN standing USING (week_start, doc_id)
    GROUP BY ALL
)
SELECT week_start, query_text,
    row_number() OVER (PARTITION BY week_start, query_text ORDER BY round(score, 6) DESC, doc_id)::INT AS rank,
    doc_id, score, source
FROM scored QUALIFY rank <= 10
