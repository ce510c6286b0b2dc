-- uses: csv_fields
SELECT file_name, line_no, integers[1] AS station, dates[2] AS obs_date, decimals[3] AS tmax,
    decimals[4] AS tmin, decimals[5] AS tavg, decimals[6] AS depart, decimals[7] AS dew_point,
    cells[8] AS wet_bulb, cells[9] AS heat, cells[10] AS cool, cells[11] AS sunrise,
    cells[12] AS sunset, cells[13] AS code_sum, cells[14] AS snow_depth, cells[15] AS water1,
    cells[16] AS snow_fall, cells[17] AS precip_total, decimals[18] AS stn_pressure,
    decimals[19] AS sea_level, decimals[20] AS result_speed, cells[21] AS result_dir,
    decimals[22] AS avg_speed
FROM (SELECT *, list_transform(fields, lambda f: if(f IN ('', 'M'), NULL, f)) AS cells
      FROM csv_fields)
WHERE source = 'weather' AND line_no > 1 AND len(fields) = 22
  AND station IS NOT NULL AND obs_date IS NOT NULL
  AND list_count(list_select(cells, [3, 4, 5, 6, 7, 18, 19, 20, 22]))
    = list_count(list_select(decimals, [3, 4, 5, 6, 7, 18, 19, 20, 22]))
