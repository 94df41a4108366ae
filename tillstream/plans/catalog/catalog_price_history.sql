WITH compared AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER product AS changed
    FROM listings WHERE price IS NOT NULL
    WINDOW product AS (PARTITION BY product_id ORDER BY logged_at, partition_no, offset_no)
), numbered AS (
    SELECT *, count(*) FILTER (changed)
        OVER (PARTITION BY product_id ORDER BY logged_at, partition_no, offset_no) AS period_no
    FROM compared
)
SELECT product_id, period_no, price, min(logged_at) AS valid_from,
    lead(min(logged_at)) OVER (PARTITION BY product_id ORDER BY period_no) AS valid_to, count(*) AS listings
FROM numbered GROUP BY product_id, period_no, price
