-- uses: report_cells
WITH own AS (
    SELECT district, station, obs_date, measure,
        if(measure IN ('snow_fall', 'precip_total') AND cell = '  T', 0.005, number) AS number,
        row_number() OVER (PARTITION BY station, year(obs_date), measure ORDER BY obs_date) AS place
    FROM report_cells JOIN stations USING (station)
    WHERE is_latest
), neighbours AS (
    SELECT *,
        lag(number IGNORE NULLS) OVER season AS earlier,
        lag(if(number IS NULL, NULL, place) IGNORE NULLS) OVER season AS earlier_place,
        lead(number IGNORE NULLS) OVER season AS later,
        lead(if(number IS NULL, NULL, place) IGNORE NULLS) OVER season AS later_place
    FROM own
    WINDOW season AS (PARTITION BY station, year(obs_date), measure ORDER BY obs_date)
), interpolated AS (
    SELECT district, station, obs_date, measure,
        if(measure IN ('snow_fall', 'precip_total'), number, coalesce(
            number,
            earlier + (later - earlier) * (place - earlier_place) / (later_place - earlier_place),
            earlier)) AS number
    FROM neighbours
), filled AS (
    SELECT station, obs_date, measure,
        coalesce(number, arg_min(number, station)
            OVER (PARTITION BY district, obs_date, measure)) AS number
    FROM interpolated
)
PIVOT filled
ON measure IN ('tmax', 'tmin', 'tavg', 'depart', 'dew_point', 'wet_bulb', 'heat', 'cool',
    'sunrise', 'sunset', 'snow_fall', 'precip_total', 'stn_pressure', 'sea_level',
    'result_speed', 'result_dir', 'avg_speed')
USING max(number)
