SELECT file_id, line_no, id AS product_id, name, category, price, description, name_tokens
FROM file_lines JOIN parsed USING (text)
WHERE NOT EXISTS (FROM newest_terms WHERE contains(lower(text), term))
