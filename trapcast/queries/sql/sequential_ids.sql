SELECT request_id, row_number() OVER (ORDER BY request_id) AS row_no, obs_date, species, trap
FROM trap_requests
