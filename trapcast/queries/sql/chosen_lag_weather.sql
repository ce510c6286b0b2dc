-- uses: located_observations, weather_peer_filled
SELECT result_id, station, days[1] AS lag_1, days[2] AS lag_3, days[3] AS lag_7, days[4] AS lag_14
FROM (
    SELECT row_id AS result_id, o.station,
        list([tmax, tmin, tavg, dew_point, wet_bulb, precip_total, depart] ORDER BY back) AS days
    FROM (SELECT *, unnest([1, 3, 7, 14]) AS back FROM located_observations) o
    LEFT JOIN weather_peer_filled w ON w.station = o.station AND w.obs_date = o.obs_date - back
    WHERE source = 'results'
    GROUP BY row_id, o.station
)
