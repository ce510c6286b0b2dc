-- uses: peer_filled_cells
PIVOT peer_filled_cells
ON measure IN ('tmax', 'tmin', 'tavg', 'depart', 'dew_point', 'wet_bulb', 'precip_total',
    'stn_pressure', 'sea_level', 'result_speed', 'result_dir', 'avg_speed')
USING max(number)
