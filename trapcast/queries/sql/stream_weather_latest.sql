-- uses: weather_latest
SELECT station, obs_date, reading_id, report_count,
    w.* EXCLUDE (station, obs_date, reading_id)
FROM weather_latest w
JOIN (SELECT station, obs_date, count(*) AS report_count FROM weather GROUP BY station, obs_date)
    USING (station, obs_date)
