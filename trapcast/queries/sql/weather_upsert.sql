WITH kept AS (
    SELECT * EXCLUDE (reading_id) FROM weather
    QUALIFY reading_id = max(reading_id) OVER (PARTITION BY station, obs_date)
), updates AS (
    SELECT DISTINCT * EXCLUDE (update_id) FROM weather_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY station, obs_date)
)
SELECT *, 'kept' AS outcome FROM kept ANTI JOIN updates USING (station, obs_date)
UNION ALL
SELECT *, 'inserted' FROM updates ANTI JOIN kept USING (station, obs_date)
UNION ALL
SELECT *, 'confirmed' FROM (FROM updates INTERSECT FROM kept)
UNION ALL
SELECT *, 'revised' FROM (FROM updates EXCEPT FROM kept) SEMI JOIN kept USING (station, obs_date)
