-- uses: load_results_csv
SELECT result_id, obs_date, species, trap, latitude, longitude, num_mosquitos, wnv_present,
    NULL::varchar AS file_name, NULL::bigint AS line_no
FROM trap_results
UNION ALL
SELECT (SELECT coalesce(max(result_id), 0) FROM trap_results)
        + row_number() OVER (ORDER BY file_name, line_no),
    obs_date, species, trap, latitude, longitude, num_mosquitos, wnv_present, file_name, line_no
FROM load_results_csv
