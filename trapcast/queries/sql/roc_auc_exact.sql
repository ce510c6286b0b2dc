-- uses: scored_observations
-- The AUC from the positives' mid-ranks, as in the Mann-Whitney test.
WITH scores AS (
    SELECT unnest(['model', 'count']) AS scorer, unnest([probability, num_mosquitos]) AS score,
        wnv_present
    FROM scored_observations
    WHERE wnv_present IN (0, 1)
), ranked AS (
    SELECT scorer, wnv_present, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scores
    WHERE score IS NOT NULL
    WINDOW by_score AS (PARTITION BY scorer ORDER BY score)
)
SELECT scorer, count(*) FILTER (wnv_present = 1) AS positives,
    count(*) FILTER (wnv_present = 0) AS negatives,
    (avg(mid_rank) FILTER (wnv_present = 1) - (positives + 1) / 2) / nullif(negatives, 0) AS auc
FROM (VALUES ('model'), ('count')) scorers (scorer) LEFT JOIN ranked USING (scorer)
GROUP BY scorer
