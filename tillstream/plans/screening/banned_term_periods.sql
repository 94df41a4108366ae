WITH hits AS (
    SELECT version_no, term, count(*) OVER (PARTITION BY partition_no, offset_no) = 1 AS alone
    FROM product_records JOIN list_terms ON version_no = version_then AND contains(lowered, term)
), runs AS (
    SELECT *, turn - row_number() OVER (PARTITION BY term ORDER BY turn) AS run
    FROM list_terms JOIN list_versions USING (version_no)
)
SELECT term, arg_min(version_no, turn) AS added_version_no, min(saved_at) AS added_at,
    last(replaced_at ORDER BY turn) AS removed_at,
    count(alone) AS blocked, count(*) FILTER (alone) AS blocked_alone
FROM runs LEFT JOIN hits USING (version_no, term) GROUP BY term, run
