SELECT partition_no, offset_no, product_id,
    CASE WHEN term_now IS NULL THEN 'release' ELSE 'withdraw' END AS verdict,
    coalesce(term_now, term_then) AS term, version_then AS old_version_no
FROM (
    SELECT *,
        (SELECT min(term) FROM newest_terms WHERE contains(lowered, term)) AS term_now,
        (SELECT min(term) FROM list_terms WHERE version_no = version_then AND contains(lowered, term)) AS term_then
    FROM product_records
)
WHERE (term_now IS NULL) <> (term_then IS NULL)
