-- uses: same_day_observations
SELECT row_id AS result_id, * EXCLUDE (source, row_id, wnv_present), wnv_present
FROM same_day_observations
WHERE source = 'results'
