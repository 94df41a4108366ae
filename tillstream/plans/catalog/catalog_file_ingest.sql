SELECT file_id, line_no, 'products_raw' AS topic, NULL::VARCHAR AS key, text AS value FROM file_lines
