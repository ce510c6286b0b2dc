SELECT 'results' AS source, result_id AS row_id, obs_date, species, trap, latitude, longitude,
    address_accuracy, num_mosquitos, wnv_present
FROM trap_results
UNION ALL
SELECT 'requests', request_id, obs_date, species, trap, latitude, longitude, address_accuracy, 1,
    NULL
FROM trap_requests
