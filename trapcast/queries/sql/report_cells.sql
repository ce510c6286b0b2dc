-- Every measure of every weather report, with its number if it is a plain decimal.
SELECT reading_id, station, obs_date, measure, cell,
    reading_id = max(reading_id) OVER (PARTITION BY station, obs_date) AS is_latest,
    CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
          AND isfinite(try_cast(cell AS double)) THEN try_cast(cell AS double) END AS number
FROM weather
UNPIVOT INCLUDE NULLS (cell FOR measure IN (
    tmax, tmin, tavg, depart, dew_point, wet_bulb, heat, cool, sunrise, sunset, snow_fall,
    precip_total, stn_pressure, sea_level, result_speed, result_dir, avg_speed))
