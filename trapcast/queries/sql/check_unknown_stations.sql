SELECT source, station, count(*) AS row_count, min(obs_date) AS first_date,
    max(obs_date) AS last_date
FROM (
    SELECT 'weather' AS source, station, obs_date FROM weather
    UNION ALL
    SELECT 'weather_updates', station, obs_date FROM weather_updates
)
WHERE station NOT IN (SELECT station FROM stations)
GROUP BY source, station
