-- uses: located_observations, weather_latest
SELECT row_id AS result_id, station, reading_id IS NOT NULL AS has_reading, tmax, tmin, depart,
    dew_point, stn_pressure
FROM located_observations LEFT JOIN weather_latest USING (station, obs_date)
WHERE source = 'results'
