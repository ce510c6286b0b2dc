-- uses: report_cells
SELECT station, measure,
    count(number) AS number_count,
    count(*) FILTER (cell IS NULL OR trim(cell, ' ') IN ('', 'M', '-')) AS missing_count,
    count(*) FILTER (trim(cell, ' ') = 'T' AND measure IN ('snow_fall', 'precip_total'))
        AS trace_count,
    count(*) - number_count - missing_count - trace_count AS unreadable_count,
    min(number) AS min_value, max(number) AS max_value
FROM report_cells
GROUP BY station, measure
