SELECT min(result_id) AS result_id, obs_date, species, trap,
    first(latitude ORDER BY result_id) AS latitude,
    first(longitude ORDER BY result_id) AS longitude,
    count(*) AS batch_count, sum(num_mosquitos)::bigint AS num_mosquitos,
    max(wnv_present) AS wnv_present
FROM trap_results
GROUP BY obs_date, species, trap
