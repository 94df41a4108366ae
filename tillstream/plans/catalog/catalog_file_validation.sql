SELECT * FROM (
    SELECT file_id, line_no, id AS product_id,
        CASE WHEN readable THEN list_filter([
            CASE WHEN coalesce(id, '') = '' THEN 'no_id' END,
            CASE WHEN coalesce(name, '') = '' THEN 'no_name' END,
            CASE WHEN coalesce(category, '') = '' THEN 'no_category' END,
            CASE WHEN coalesce(price, 0) <= 0 THEN 'bad_price' END,
            CASE WHEN id <> '' AND line_no > min(line_no) OVER (PARTITION BY file_id, id) THEN 'repeated_id' END
        ], lambda fault: fault IS NOT NULL) ELSE ['unreadable'] END AS faults,
        text AS line_text
    FROM file_lines LEFT JOIN parsed USING (text) WHERE regexp_matches(text, '[^ \t]')
) WHERE len(faults) > 0
