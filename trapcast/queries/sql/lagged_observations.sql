-- uses: located_observations, weather_peer_filled
-- Results and requests with their 57 lagged features.
WITH weeks AS (
    SELECT source, row_id, flatten(
        list([tmax, tmin, tavg, dew_point, wet_bulb, precip_total, depart] ORDER BY back)) AS days
    FROM (SELECT *, unnest(range(1, 8))::int AS back FROM located_observations) o
    LEFT JOIN weather_peer_filled w ON w.station = o.station AND w.obs_date = o.obs_date - back
    GROUP BY source, row_id
)
SELECT o.*, year(obs_date)::int AS obs_year,
    [if(isfinite(latitude), latitude, NULL), if(isfinite(longitude), longitude, NULL)] || days
        || [flag_1, flag_2, flag_3, flag_4, flag_5, flag_6]::double[] AS features
FROM located_observations o
JOIN weeks USING (source, row_id)
LEFT JOIN species_flags USING (species)
