-- uses: report_cells
-- Forecasting weather with one row per station, date and measure.
WITH own AS (
    SELECT district, station, obs_date, measure,
        if(measure = 'precip_total' AND trim(cell, ' ') = 'T', 0.001, number) AS number
    FROM report_cells JOIN stations USING (station)
    WHERE is_latest
)
SELECT s.station, d.obs_date, own.station IS NULL AS borrowed_row, d.measure,
    coalesce(own.number, arg_min(own.number, s.station)
        OVER (PARTITION BY d.district, d.obs_date, d.measure)) AS number
FROM (SELECT DISTINCT district, obs_date, measure FROM own) d
JOIN stations s ON s.district = d.district
LEFT JOIN own ON own.station = s.station AND own.obs_date = d.obs_date AND own.measure = d.measure
