WITH documents AS (
    SELECT index_name, object, row_number() OVER (ORDER BY logged_at, partition_no, offset_no) AS doc
    FROM (
        SELECT 'products' AS index_name, logged_at, partition_no, offset_no, text FROM indexed_products
        UNION SELECT 'orders', logged_at, partition_no, offset_no, text FROM order_rows
    ) JOIN objects USING (text)
), nodes AS (
    WITH RECURSIVE walk AS (
        SELECT index_name, doc, []::VARCHAR[] AS path, []::BIGINT[] AS place, object::JSON AS node FROM documents
        UNION ALL
        SELECT index_name, doc, path || names[n:n], place || [coalesce(list_position(names, names[n]), n)], child
        FROM (
            SELECT *, generate_subscripts(children, 1) AS n, unnest(children) AS child
            FROM (
                SELECT *, json_keys(node) AS names, json_extract(node, '$.*') || json_extract(node, '$[*]') AS children
                FROM walk
            )
        )
        WHERE NOT coalesce(list_contains(names[n + 1:], names[n]), false)
    )
    FROM walk
), scalars AS (
    SELECT index_name, doc, array_to_string(path, '.') AS field_path,
        CASE
            WHEN json_type(node) = 'VARCHAR' THEN 'text'
            WHEN json_type(node) = 'BOOLEAN' THEN 'boolean'
            WHEN regexp_full_match(node::VARCHAR, '-?\d+') THEN 'long'
            ELSE 'float'
        END AS kind,
        first(kind) OVER (PARTITION BY index_name, field_path ORDER BY doc, place) AS mapped_type
    FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
SELECT index_name, field_path, mapped_type, count(DISTINCT doc) AS docs,
    count(DISTINCT doc) FILTER (kind <> mapped_type) AS conflict_docs
FROM scalars GROUP BY ALL
