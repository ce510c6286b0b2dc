-- uses: scored_observations
SELECT row_id AS request_id, station, probability, probability > 0.5 AS predicted
FROM scored_observations
WHERE source = 'requests'
