-- uses: positives_by_group
SELECT group_kind AS dictionary, group_value AS category,
    row_number() OVER (PARTITION BY group_kind ORDER BY group_value) AS code
FROM positives_by_group
QUALIFY NOT (group_kind = 'species' AND group_value = 'UNSPECIFIED CULEX')
UNION ALL
SELECT 'species', 'UNSPECIFIED CULEX', count(DISTINCT species) + 1 FROM trap_results
