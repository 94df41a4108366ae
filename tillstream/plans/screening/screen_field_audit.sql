WITH texts AS (
    SELECT *, lower(name) AS plain_name, lower(description) AS plain_description,
        regexp_replace(plain_name, '[^\pL\pN]', '', 'g') AS tight_name,
        regexp_replace(plain_description, '[^\pL\pN]', '', 'g') AS tight_description
    FROM product_records WHERE readable
), tested AS (
    SELECT partition_no, offset_no, product_id,
        min(term) FILTER (contains(lowered, term)) AS raw,
        min(term) FILTER (contains(plain_name, term) OR contains(plain_description, term)) AS decoded,
        min(term) FILTER (
            length(tight) >= 5 AND (contains(tight_name, tight) OR contains(tight_description, tight))
        ) AS squeezed
    FROM texts, (SELECT term, regexp_replace(term, '[^\pL\pN]', '', 'g') AS tight FROM newest_terms)
    GROUP BY ALL
)
SELECT partition_no, offset_no, product_id,
    CASE WHEN raw IS NOT NULL THEN 'other_field' WHEN decoded IS NOT NULL THEN 'escaped' ELSE 'spelt_apart' END AS finding,
    coalesce(raw, decoded, squeezed) AS term
FROM tested WHERE term IS NOT NULL AND (raw IS NULL OR decoded IS NULL)
