-- Relations that the SQL definitions build on. Those that a statement doesn't use cost nothing.
WITH
-- DuckDB writes '?' for an invalid byte. Between the real question marks, that becomes U+FFFD.
decoded AS (
    SELECT bytes, coalesce(try(decode(bytes)), array_to_string([
        replace(decode(part::BLOB, 'replace'), '?', chr(65533)) FOR part IN string_split(bytes::VARCHAR, '?')
    ], '?')) AS text
    FROM (
        SELECT payload AS bytes FROM order_log UNION SELECT payload FROM recommend_log
        UNION SELECT payload FROM product_log UNION SELECT msg_key FROM product_log
    )
),
order_rows AS (SELECT * EXCLUDE (bytes) FROM order_log LEFT JOIN decoded ON payload = bytes),
product_rows AS (SELECT * EXCLUDE (bytes) FROM product_log LEFT JOIN decoded ON payload = bytes),
request_rows AS (SELECT * EXCLUDE (bytes) FROM recommend_log LEFT JOIN decoded ON payload = bytes),
all_logs AS (FROM order_log UNION ALL FROM product_log UNION ALL FROM recommend_log),

file_lines AS (
    SELECT file_id, uploaded_at, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS text
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
        FROM catalog_files WHERE body <> ''
    )
),
submitted_orders AS (
    SELECT call_id,
        '{"productId":' || to_json(coalesce(arg1, '')) || ',"quantity":' || coalesce(arg2, '')
            || ',"timestamp":' || floor(epoch(called_at))::BIGINT || '}' AS text
    FROM client_calls WHERE command = 'order'
),

-- Every readable text with the JSON object that it begins with.
leading_objects AS (
    SELECT text, CASE WHEN json_valid(text) THEN text ELSE list_filter(
            [array_to_string(parts[:n], '}') || '}' FOR n IN range(1, len(parts))],
            lambda start: json_valid(start)
        )[1] END AS object
    FROM (
        SELECT text, string_split(text, '}') AS parts
        FROM (
            SELECT text FROM order_rows UNION SELECT text FROM product_rows
            UNION SELECT text FROM request_rows UNION SELECT text FROM file_lines
            UNION SELECT text FROM submitted_orders UNION SELECT body FROM search_responses
        )
        WHERE regexp_matches(text, '^[ \t\r\n]*\{')
    )
),
-- DuckDB tolerates NaN, Infinity and trailing commas, which JSON does not.
objects AS (
    FROM leading_objects
    WHERE NOT regexp_matches(regexp_replace(object, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')
),
response_hits AS (
    SELECT call_id, generate_subscripts(hits, 1)::INT AS position, unnest(hits) AS hit
    FROM (
        SELECT call_id, json_extract(object, '$.hits.hits[*]') AS hits
        FROM search_responses JOIN objects ON body = text
    )
),
-- Names and values backwards, so that a search finds the last of a repeated name.
members AS (
    SELECT text, list_reverse(json_keys(object)) AS names, list_reverse(json_extract(object, '$.*')) AS vals
    FROM (
        FROM objects
        UNION SELECT source, source FROM (SELECT (hit -> '_source')::VARCHAR AS source FROM response_hits)
        WHERE source LIKE '{%'
    )
),
parsed AS (
    SELECT text, true AS readable,
        vals[list_position(names, 'productId')] ->> '$' AS productId,
        vals[list_position(names, 'quantity')]::VARCHAR AS quantity_json,
        try_cast(regexp_extract(quantity_json, '^-?\d+$') AS INT) AS quantity,
        vals[list_position(names, 'timestamp')]::VARCHAR AS timestamp_json,
        try_cast(regexp_extract(timestamp_json, '^-?\d+$') AS BIGINT) AS seconds,
        vals[list_position(names, 'id')] ->> '$' AS id,
        vals[list_position(names, 'name')] ->> '$' AS name,
        vals[list_position(names, 'category')] ->> '$' AS category,
        vals[list_position(names, 'description')] ->> '$' AS description,
        vals[list_position(names, 'price')]::VARCHAR AS price_json,
        CASE WHEN regexp_full_match(price_json, '"-?\d+(\.\d+)?"|-?\d.*')
            THEN try_cast(trim(price_json, '"') AS DECIMAL(10, 2)) END AS price,
        vals[list_position(names, 'user')] ->> '$' AS login,
        vals[list_position(names, 'action')] ->> '$' AS action,
        regexp_extract_all(lower(coalesce(name, '')), '\pN+(?:[.,]\pN+)+|[\pL\pN_]+') AS name_tokens
    FROM members
),

parsed_orders AS (FROM order_rows LEFT JOIN parsed USING (text)),
complete_orders AS (
    SELECT DISTINCT partition_no, offset_no, productId AS product_id, quantity,
        to_timestamp(seconds) AS ordered_at, logged_at,
        timezone('UTC', ordered_at)::DATE AS order_date, timezone('UTC', logged_at)::DATE AS log_date
    FROM parsed_orders
    WHERE productId <> '' AND quantity IS NOT NULL AND seconds BETWEEN 0 AND 4102444799
),

list_versions AS (
    SELECT version_no, saved_at, body_text,
        row_number() OVER history AS turn, lead(saved_at) OVER history AS replaced_at
    FROM (SELECT *, try(decode(body)) AS body_text FROM banned_lists)
    WHERE body_text IS NOT NULL
    WINDOW history AS (ORDER BY saved_at, version_no)
),
list_words AS (
    SELECT DISTINCT version_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
    FROM (SELECT version_no, unnest(regexp_split_to_array(body_text, '[\r\n]')) AS line FROM list_versions)
    WHERE word <> ''
),
list_terms AS (SELECT DISTINCT version_no, lower(word) AS term FROM list_words),
newest_terms AS (SELECT term FROM list_terms JOIN list_versions USING (version_no) WHERE replaced_at IS NULL),
proposed_terms AS (
    SELECT DISTINCT lower(regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS term
    FROM candidate_terms WHERE term <> ''
),

judged_product_rows AS (
    SELECT *, EXISTS (FROM newest_terms WHERE contains(lowered, term)) AS blocked,
        (SELECT arg_max(version_no, turn) FROM list_versions WHERE saved_at <= logged_at) AS version_then
    FROM (SELECT *, lower(text) AS lowered FROM product_rows)
),
product_records AS (
    SELECT partition_no, offset_no, logged_at, text, lowered, blocked, version_then, readable,
        'products+' || partition_no || '+' || offset_no AS doc_id,
        id AS product_id, name, category, price, description, name_tokens
    FROM (SELECT DISTINCT * FROM judged_product_rows) LEFT JOIN parsed USING (text)
),
listings AS (
    SELECT *, lead(logged_at) OVER (PARTITION BY product_id ORDER BY logged_at, partition_no, offset_no) AS relisted_at
    FROM product_records WHERE product_id <> ''
),
current_listings AS (FROM listings WHERE relisted_at IS NULL),
listed_orders AS (
    SELECT o.*, l.category, l.price, l.lowered
    FROM complete_orders o LEFT JOIN listings l ON l.product_id = o.product_id
        AND l.logged_at <= o.ordered_at AND o.ordered_at < coalesce(l.relisted_at, 'infinity')
),
indexed_products AS (FROM product_records WHERE readable AND NOT blocked),
name_words AS (
    SELECT doc_id, unnest(name_tokens) AS token, (generate_subscripts(name_tokens, 1) - 1)::INT AS position,
        len(name_tokens)::INT AS name_length
    FROM indexed_products
),

searches AS (
    SELECT *, arg1 AS query_text, regexp_extract_all(lower(arg1), '\pN+(?:[.,]\pN+)+|[\pL\pN_]+') AS tokens
    FROM client_calls WHERE command = 'search' AND arg1 IS NOT NULL
),
query_words AS (SELECT DISTINCT query_text, unnest(tokens) AS token FROM searches),
field_tokens AS (
    SELECT doc_id, field, regexp_extract_all(lower(content), '\pN+(?:[.,]\pN+)+|[\pL\pN_]+') AS tokens
    FROM (
        SELECT doc_id, unnest(['name', 'category', 'description']) AS field, unnest([name, category, description]) AS content
        FROM indexed_products
    )
    WHERE len(tokens) > 0
),
field_scores AS (
    SELECT query_text, doc_id, field,
        sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM (
        SELECT doc_id, field, token, dl, count(*) AS f, count(*) OVER (PARTITION BY field, token)::DOUBLE AS n
        FROM (SELECT doc_id, field, len(tokens) AS dl, unnest(tokens) AS token FROM field_tokens)
        GROUP BY doc_id, field, token, dl
    )
    JOIN (SELECT field, count(*) AS docs, avg(len(tokens)) AS avgdl FROM field_tokens GROUP BY field) USING (field)
    JOIN query_words USING (token)
    GROUP BY ALL
),

purchases AS (
    SELECT *, arg1 AS product_id, timezone('UTC', called_at)::DATE AS day
    FROM client_calls WHERE command = 'order' AND arg1 <> ''
),
basket_items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY login, day) AS basket, product_id
    FROM purchases WHERE login IS NOT NULL
),
basket_counts AS (SELECT product_id, count(*) AS baskets FROM basket_items GROUP BY product_id),
partners AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS together,
        row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS rank
    FROM basket_items a JOIN basket_items b ON a.basket = b.basket AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id HAVING together >= 2 QUALIFY rank <= 10
),
requests AS (
    SELECT DISTINCT partition_no, offset_no, logged_at, login
    FROM request_rows JOIN parsed USING (text) WHERE login <> '' AND action = 'recommendation_request'
),

samples AS (
    SELECT *, lag(scraped_at) OVER series AS previous_at, lag(reading) OVER series AS previous_reading,
        lead(scraped_at) OVER series AS next_at,
        (epoch_us(scraped_at) - epoch_us(previous_at)) / 1e6 AS step_seconds,
        to_timestamp(floor(epoch(scraped_at) / 3600) * 3600) AS hour_start
    FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading))
    WINDOW series AS (PARTITION BY site, job, instance, metric, labels ORDER BY scraped_at)
),
broker_checks AS (FROM samples WHERE metric = 'up' AND job = 'kafka_brokers'),
down_checks AS (
    SELECT *, max(scraped_at) FILTER (previous_reading IS DISTINCT FROM 0)
        OVER (PARTITION BY site, instance, labels ORDER BY scraped_at) AS active_at
    FROM broker_checks WHERE reading = 0
),
alerts AS (
    SELECT site, instance, labels, active_at,
        min(scraped_at) FILTER (scraped_at >= active_at + INTERVAL 60 SECOND) AS fired_at,
        max(scraped_at) AS last_down_at, last(next_at ORDER BY scraped_at) AS resolved_at
    FROM down_checks GROUP BY ALL HAVING fired_at IS NOT NULL
)
