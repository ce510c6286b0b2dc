-- uses: located_observations, weather_gap_filled, ordinal_dictionaries, canonical_trap_ids
-- Results and requests with their 267 retrospective features.
WITH fortnights AS (
    SELECT d.station, d.obs_date, flatten(list([tmax, tmin, tavg, depart, dew_point, wet_bulb,
        heat, cool, sunrise, sunset, snow_fall, precip_total, stn_pressure, sea_level,
        result_speed, result_dir, avg_speed] ORDER BY shift)) AS days
    FROM (SELECT *, unnest(range(-7, 8))::int AS shift
          FROM (SELECT DISTINCT station, obs_date FROM located_observations)) d
    LEFT JOIN weather_gap_filled w ON w.station = d.station AND w.obs_date = d.obs_date + shift
    GROUP BY d.station, d.obs_date
)
SELECT source, row_id, year(o.obs_date)::int AS obs_year,
    list_transform(
        [s.code, t.code, latitude, longitude, address_accuracy, num_mosquitos, year(o.obs_date),
         month(o.obs_date), day(o.obs_date), dayofyear(o.obs_date), week(o.obs_date), o.station],
        lambda x: if(isfinite(x), x, NULL)) || days AS features,
    wnv_present
FROM located_observations o
JOIN fortnights f ON f.station IS NOT DISTINCT FROM o.station AND f.obs_date = o.obs_date
LEFT JOIN canonical_trap_ids c ON c.trap = o.trap
LEFT JOIN ordinal_dictionaries s ON s.dictionary = 'species' AND s.category = o.species
LEFT JOIN ordinal_dictionaries t
    ON t.dictionary = 'trap' AND t.category = if(source = 'requests', canonical_trap, o.trap)
