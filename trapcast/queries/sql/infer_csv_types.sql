-- uses: csv_named_cells
SELECT source, file_name, field_no, field_name,
    CASE count(known) WHEN 0 THEN 'double' WHEN count(as_integer) THEN 'bigint'
         WHEN count(*) FILTER (regexp_full_match(known, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *'))
         THEN 'double' ELSE 'string' END AS inferred_type,
    count(known) AS value_count, count(line_no) - count(known) AS null_count
FROM (SELECT *, if(source = 'weather' AND cell IN ('M', '-'), NULL, cell) AS known
      FROM csv_named_cells)
GROUP BY source, file_name, field_no, field_name
