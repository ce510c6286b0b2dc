-- uses: report_cells
PIVOT (SELECT station, obs_date, reading_id, measure, number FROM report_cells WHERE is_latest)
ON measure IN ('tmax', 'tmin', 'tavg', 'depart', 'dew_point', 'stn_pressure', 'sea_level',
    'result_speed', 'avg_speed')
USING max(number)
