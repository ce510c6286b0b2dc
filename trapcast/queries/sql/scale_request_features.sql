-- uses: lagged_entries
WITH training AS (
    FROM lagged_entries WHERE wnv_present IN (0, 1)
), means AS (
    SELECT feature_no, favg(x) AS center FROM training GROUP BY feature_no
), fitted AS (
    SELECT feature_no, center, if(min(x) = max(x), 1, stddev_pop(coalesce(x, center))) AS spread
    FROM training JOIN means USING (feature_no)
    GROUP BY feature_no, center
)
SELECT row_id AS request_id, list(coalesce((x - center) / spread, 0) ORDER BY feature_no) AS scaled
FROM lagged_entries LEFT JOIN fitted USING (feature_no)
WHERE source = 'requests'
GROUP BY row_id
