WITH published AS (
    SELECT productId AS id, sum(quantity)::BIGINT AS units FROM parsed_orders GROUP BY productId
),
once AS (
    SELECT productId AS id, sum(quantity)::BIGINT AS units
    FROM (SELECT DISTINCT partition_no, offset_no, productId, quantity FROM parsed_orders)
    GROUP BY productId
),
ordered AS (
    SELECT product_id AS id, sum(quantity)::BIGINT AS units FROM complete_orders GROUP BY product_id
)
SELECT published.id AS product_id, published.units AS published_units,
    published.units - once.units AS replayed_units,
    once.units - coalesce(ordered.units, 0) AS incomplete_units,
    coalesce(ordered.units, 0) AS ordered_units
FROM published
JOIN once ON once.id IS NOT DISTINCT FROM published.id
LEFT JOIN ordered ON ordered.id = published.id
WHERE published_units <> ordered_units
