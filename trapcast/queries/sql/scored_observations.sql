-- uses: lagged_entries
-- Results and requests with their probability under the saved model.
WITH terms AS (
    FROM model_terms WHERE isfinite(center) AND isfinite(spread) AND isfinite(weight)
), margins AS (
    SELECT source, row_id, list_sum(list(
        coalesce(weight * (x - center) / if(spread = 0, 1, spread), 0) ORDER BY feature_no))
        + coalesce((SELECT weight FROM terms WHERE feature_no = 0), 0) AS margin
    FROM lagged_entries LEFT JOIN terms USING (feature_no)
    GROUP BY source, row_id
)
SELECT source, row_id, station, trap, obs_year, num_mosquitos, wnv_present,
    1 / (1 + exp(-margin)) AS probability
FROM lagged_observations JOIN margins USING (source, row_id)
