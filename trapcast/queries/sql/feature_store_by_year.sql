-- uses: features_centered
WITH per_feature AS (
    SELECT obs_year, feature_no, count(*) AS row_count,
        count(*) FILTER (wnv_present IN (0, 1)) AS labelled,
        count(*) FILTER (wnv_present = 1) AS positives,
        count(*) - count(x) AS null_entries, favg(x) AS mean
    FROM (SELECT obs_year, wnv_present, unnest(range(1, 268)) AS feature_no, unnest(features) AS x
          FROM features_centered)
    GROUP BY obs_year, feature_no
)
SELECT obs_year, row_count, labelled, positives, sum(null_entries)::bigint AS null_entries,
    list(mean ORDER BY feature_no) AS feature_means
FROM per_feature
GROUP BY obs_year, row_count, labelled, positives
