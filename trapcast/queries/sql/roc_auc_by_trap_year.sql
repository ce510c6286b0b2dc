-- uses: scored_observations
-- The AUC from the positives' mid-ranks, as in the Mann-Whitney test.
SELECT trap, obs_year, count(*) FILTER (wnv_present = 1) AS positives,
    count(*) FILTER (wnv_present = 0) AS negatives,
    (avg(mid_rank) FILTER (wnv_present = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scored_observations
    WHERE wnv_present IN (0, 1)
    WINDOW by_score AS (PARTITION BY trap, obs_year ORDER BY probability)
)
GROUP BY trap, obs_year
