-- uses: csv_fields
-- One row per header field and line as wide as its header; one without a line if there is none.
SELECT h.source, h.file_name, r.line_no, generate_subscripts(h.fields, 1)::int AS field_no,
    unnest(h.fields) AS field_name, nullif(unnest(r.fields), '') AS cell,
    unnest(r.integers) AS as_integer, unnest(r.decimals) AS as_decimal, unnest(r.dates) AS as_date
FROM csv_fields h
LEFT JOIN csv_fields r ON r.source = h.source AND r.file_name = h.file_name AND r.line_no > 1
    AND len(r.fields) = len(h.fields)
WHERE h.line_no = 1
