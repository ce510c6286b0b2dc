WITH results AS (
    SELECT year(obs_date) AS obs_year, count(*) AS result_rows,
        count(*) FILTER (wnv_present = 1) AS positives,
        count(*) FILTER (wnv_present = 0) AS negatives
    FROM trap_results GROUP BY obs_year
), requests AS (
    SELECT year(obs_date) AS obs_year, count(*) AS request_rows FROM trap_requests GROUP BY obs_year
), reports AS (
    SELECT year(obs_date) AS obs_year, count(*) AS weather_rows FROM weather GROUP BY obs_year
)
SELECT obs_year::int AS obs_year, coalesce(result_rows, 0) AS result_rows,
    coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives,
    coalesce(request_rows, 0) AS request_rows, coalesce(weather_rows, 0) AS weather_rows
FROM results FULL JOIN requests USING (obs_year) FULL JOIN reports USING (obs_year)
