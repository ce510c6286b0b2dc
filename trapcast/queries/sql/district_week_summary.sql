-- uses: merge_split_records, nearest_station, weather_peer_filled
SELECT district, date_trunc('week', obs_date)::date AS week_start, count(*) AS catch_count,
    count(DISTINCT trap) AS trap_count, count(*) FILTER (wnv_present = 1) AS positive_catches,
    coalesce(sum(num_mosquitos), 0)::bigint AS num_mosquitos, avg(tavg) AS mean_tavg,
    avg(precip_total) AS mean_precip
FROM merge_split_records
JOIN nearest_station USING (result_id)
JOIN stations USING (station)
LEFT JOIN weather_peer_filled USING (station, obs_date)
GROUP BY district, week_start
