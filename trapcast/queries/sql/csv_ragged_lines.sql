-- uses: csv_fields
SELECT source, file_name, line_no, len(fields)::int AS field_count,
    CASE source WHEN 'weather' THEN 22 WHEN 'results' THEN 12 ELSE 11 END AS expected_count,
    line_text
FROM csv_fields
WHERE line_no > 1 AND field_count IS DISTINCT FROM expected_count
