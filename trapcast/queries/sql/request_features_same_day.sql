-- uses: same_day_observations
SELECT row_id AS request_id, * EXCLUDE (source, row_id, wnv_present)
FROM same_day_observations
WHERE source = 'requests'
