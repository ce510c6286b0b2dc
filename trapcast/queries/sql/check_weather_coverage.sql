-- uses: located_observations
WITH needs AS (
    SELECT source, district, station, obs_date + unnest(range(-7, 8))::int AS needed_date
    FROM located_observations JOIN stations USING (station)
), needed AS (
    SELECT district, station, needed_date, count(*) FILTER (source = 'results') AS result_rows,
        count(*) FILTER (source = 'requests') AS request_rows
    FROM needs
    GROUP BY district, station, needed_date
)
SELECT station, needed_date, result_rows, request_rows,
    EXISTS (FROM weather w JOIN stations s USING (station)
        WHERE s.district = n.district AND w.obs_date = n.needed_date) AS peer_available
FROM needed n
WHERE NOT EXISTS (FROM weather w WHERE w.station = n.station AND w.obs_date = n.needed_date)
