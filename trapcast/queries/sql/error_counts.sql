-- uses: scored_observations
SELECT obs_year, count(*) AS row_count, count(*) FILTER (wnv_present = 1) AS positives,
    count(*) FILTER (probability > 0.5 AND wnv_present = 0) AS false_positives,
    count(*) FILTER (probability <= 0.5 AND wnv_present = 1) AS false_negatives,
    false_positives + false_negatives AS error_count
FROM scored_observations
WHERE wnv_present IN (0, 1)
GROUP BY obs_year
