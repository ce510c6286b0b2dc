-- uses: weather_latest
SELECT district, obs_date,
    list(station ORDER BY station) AS station_slots,
    list(reading_id IS NOT NULL ORDER BY station) AS reported,
    list(tmax ORDER BY station) AS tmax,
    list(tmin ORDER BY station) AS tmin,
    list(depart ORDER BY station) AS depart,
    list(dew_point ORDER BY station) AS dew_point,
    list(stn_pressure ORDER BY station) AS stn_pressure
FROM (SELECT DISTINCT district, obs_date FROM weather_latest JOIN stations USING (station))
JOIN stations USING (district)
LEFT JOIN weather_latest USING (station, obs_date)
GROUP BY district, obs_date
