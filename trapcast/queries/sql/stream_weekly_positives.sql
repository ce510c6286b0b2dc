SELECT trap, date_trunc('week', obs_date)::date AS week_start, count(*) AS row_count,
    count(*) FILTER (wnv_present IN (0, 1)) AS labelled,
    count(*) FILTER (wnv_present = 1) AS positives,
    coalesce(sum(num_mosquitos), 0)::bigint AS num_mosquitos,
    min(obs_date) FILTER (wnv_present = 1) AS first_positive
FROM trap_results
GROUP BY trap, week_start
