-- uses: lagged_observations
SELECT row_id AS request_id, features FROM lagged_observations WHERE source = 'requests'
