SELECT station, obs_date, count(*) AS row_count,
    count(DISTINCT [tmax, tmin, tavg, depart, dew_point, wet_bulb, heat, cool, sunrise, sunset,
        code_sum, snow_depth, water1, snow_fall, precip_total, stn_pressure, sea_level,
        result_speed, result_dir, avg_speed]) AS version_count,
    min(reading_id) AS first_reading_id, max(reading_id) AS last_reading_id
FROM weather
GROUP BY station, obs_date
HAVING count(*) > 1
