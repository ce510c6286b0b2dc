-- uses: scored_observations
SELECT row_id AS request_id, probability FROM scored_observations WHERE source = 'requests'
