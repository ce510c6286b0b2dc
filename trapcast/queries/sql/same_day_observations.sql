-- uses: located_observations, weather_latest
-- Results and requests with their same-day features, nulls filled by the results' means.
WITH unfilled AS (
    SELECT source, row_id, num_mosquitos, flag_1, flag_2, flag_3, flag_4, flag_5, flag_6, tmax,
        tmin, depart, dew_point, stn_pressure, wnv_present
    FROM located_observations
    LEFT JOIN species_flags USING (species)
    LEFT JOIN weather_latest USING (station, obs_date)
), filled AS (
    SELECT source, row_id, wnv_present, feature,
        coalesce(number, avg(number) FILTER (source = 'results') OVER (PARTITION BY feature), 0)
            AS number
    FROM unfilled
    UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (source, row_id, wnv_present))))
)
PIVOT filled
ON feature IN ('num_mosquitos', 'flag_1', 'flag_2', 'flag_3', 'flag_4', 'flag_5', 'flag_6',
    'tmax', 'tmin', 'depart', 'dew_point', 'stn_pressure')
USING max(number)
