-- uses: report_cells
WITH cells AS (
    SELECT district, station, obs_date, measure, number,
        row_number() OVER (PARTITION BY station, year(obs_date), measure ORDER BY obs_date) AS place
    FROM report_cells JOIN stations USING (station)
    WHERE is_latest
), others AS (
    SELECT measure, number, place,
        avg(number) OVER (PARTITION BY measure
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS mean,
        arg_min(number, station) OVER (PARTITION BY district, obs_date, measure
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS peer,
        lag(number IGNORE NULLS) OVER season AS earlier,
        lag(if(number IS NULL, NULL, place) IGNORE NULLS) OVER season AS earlier_place,
        lead(number IGNORE NULLS) OVER season AS later,
        lead(if(number IS NULL, NULL, place) IGNORE NULLS) OVER season AS later_place
    FROM (SELECT unnest(['tmax', 'tmin', 'depart', 'dew_point', 'stn_pressure']) AS measure)
    LEFT JOIN cells USING (measure)
    WINDOW season AS (PARTITION BY station, year(obs_date), measure ORDER BY obs_date)
), estimates AS (
    SELECT measure, number, mean, peer, coalesce(
        earlier + (later - earlier) * (place - earlier_place) / (later_place - earlier_place),
        earlier) AS interpolate
    FROM others
)
SELECT measure, method, count(number) AS known_count, count(number - estimate) AS estimated_count,
    avg(abs(number - estimate)) AS mean_abs_error
FROM estimates UNPIVOT INCLUDE NULLS (estimate FOR method IN (mean, peer, interpolate))
GROUP BY measure, method
