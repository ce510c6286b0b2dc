-- uses: weather_peer_filled
SELECT station, obs_date, borrowed_row, tmax, tmin, tavg, dew_point, wet_bulb, precip_total, depart
FROM weather_peer_filled
