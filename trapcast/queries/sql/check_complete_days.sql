WITH per_station AS (
    SELECT district, obs_date, station, count(reading_id) AS reports
    FROM (SELECT DISTINCT district, obs_date FROM weather JOIN stations USING (station))
    JOIN stations USING (district)
    LEFT JOIN weather USING (station, obs_date)
    GROUP BY district, obs_date, station
)
SELECT district, obs_date, sum(reports)::bigint AS row_count,
    coalesce(list(station ORDER BY station) FILTER (reports = 0), []) AS missing_stations,
    coalesce(list(station ORDER BY station) FILTER (reports > 1), []) AS repeated_stations
FROM per_station
GROUP BY district, obs_date
HAVING bool_or(reports <> 1)
