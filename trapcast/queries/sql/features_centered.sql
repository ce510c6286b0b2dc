-- uses: centered_observations
SELECT row_id AS result_id, obs_year, features, wnv_present
FROM centered_observations
WHERE source = 'results'
