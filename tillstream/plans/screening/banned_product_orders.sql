SELECT product_id, count(*) AS order_count, sum(quantity)::BIGINT AS units,
    min(ordered_at) AS first_at, max(ordered_at) AS last_at
FROM listed_orders JOIN list_versions v
    ON saved_at <= ordered_at AND ordered_at < coalesce(replaced_at, 'infinity')
WHERE EXISTS (FROM list_terms t WHERE t.version_no = v.version_no AND contains(lowered, term))
GROUP BY product_id
