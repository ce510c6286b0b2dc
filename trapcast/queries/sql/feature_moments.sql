-- uses: centered_observations
SELECT source, feature_no::int AS feature_no, count(x) AS value_count,
    count(row_id) - count(x) AS null_count,
    if(min(x) = max(x), min(x), favg(x)) AS mean_value,
    if(min(x) = max(x), 0, stddev_pop(x)) AS std_value
FROM (
    SELECT source, row_id, unnest(range(1, 268)) AS feature_no, unnest(features) AS x
    FROM (VALUES ('results'), ('requests')) sources (source)
    LEFT JOIN centered_observations USING (source)
)
GROUP BY source, feature_no
