-- uses: positives_by_group
SELECT group_kind AS dictionary, group_value AS category,
    row_number() OVER (PARTITION BY group_kind ORDER BY positive_rate DESC, group_value) AS code,
    labelled, positive_rate
FROM positives_by_group
WHERE labelled > 0
