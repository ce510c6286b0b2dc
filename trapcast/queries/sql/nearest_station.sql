-- uses: located_observations
SELECT row_id AS result_id, station, squared_distance
FROM located_observations
WHERE source = 'results'
