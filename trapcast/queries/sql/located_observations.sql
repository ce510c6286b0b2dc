-- uses: stack_observations
-- Results and requests with their nearest station, found by trying every station.
SELECT * EXCLUDE (nearest), nearest.station AS station, nearest.distance AS squared_distance
FROM (
    SELECT o.*, (
        SELECT min({
            distance: (o.latitude - s.latitude) * (o.latitude - s.latitude)
                + (o.longitude - s.longitude) * (o.longitude - s.longitude),
            station: s.station})
        FROM stations s
        WHERE isfinite(s.latitude) AND isfinite(s.longitude)
          AND isfinite(o.latitude) AND isfinite(o.longitude)
    ) AS nearest
    FROM stack_observations o
)
