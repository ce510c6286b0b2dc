-- Every delivered line with its fields as text, and as the numbers and dates that they spell.
-- The fields are null where the quoting is broken.
SELECT *,
    list_transform(fields, lambda f:
        if(regexp_full_match(f, ' *[+-]?[0-9]+ *'), try_cast(f AS bigint), NULL)) AS integers,
    list_transform(fields, lambda f:
        if(regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
           AND isfinite(try_cast(f AS double)), try_cast(f AS double), NULL)) AS decimals,
    list_transform(fields, lambda f:
        if(regexp_full_match(f, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND f NOT LIKE '0000%',
           try_cast(f AS date), NULL)) AS dates
FROM (
    SELECT source, file_name, line_no, line_text,
        CASE WHEN line_text = '' THEN []
             WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
             THEN list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
        END AS fields
    FROM (
        SELECT 'weather' AS source, * FROM weather_csv
        UNION ALL SELECT 'results', * FROM results_csv
        UNION ALL SELECT 'requests', * FROM requests_csv
    )
)
