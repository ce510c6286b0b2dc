SELECT group_kind, group_value, count(*) AS row_count,
    count(*) FILTER (wnv_present IN (0, 1)) AS labelled,
    count(*) FILTER (wnv_present = 1) AS positives,
    positives / nullif(labelled, 0) AS positive_rate
FROM trap_results UNPIVOT (group_value FOR group_kind IN (species, trap))
GROUP BY group_kind, group_value
