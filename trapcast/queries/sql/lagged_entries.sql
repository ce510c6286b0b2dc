-- uses: lagged_observations
-- One row per observation and lagged feature.
SELECT source, row_id, wnv_present, unnest(range(1, 58)) AS feature_no, unnest(features) AS x
FROM lagged_observations
