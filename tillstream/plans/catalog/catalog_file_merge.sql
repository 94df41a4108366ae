WITH uploads AS (
    SELECT id AS product_id, name, category, price, description
    FROM file_lines JOIN parsed USING (text) WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT u.*,
    CASE
        WHEN l.product_id IS NULL THEN 'inserted'
        WHEN (u.name, u.category, u.price, u.description)
            IS NOT DISTINCT FROM (l.name, l.category, l.price, l.description) THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM uploads u LEFT JOIN current_listings l ON l.product_id = u.product_id
UNION ALL
SELECT product_id, name, category, price, description, 'untouched'
FROM current_listings ANTI JOIN uploads USING (product_id)
