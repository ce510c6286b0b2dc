-- uses: centered_observations
SELECT row_id AS request_id, features FROM centered_observations WHERE source = 'requests'
