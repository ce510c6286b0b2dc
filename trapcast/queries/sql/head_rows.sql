-- uses: features_lagged
SELECT result_id, row_number() OVER (ORDER BY result_id)::int AS row_no, features, wnv_present
FROM features_lagged
WHERE wnv_present IN (0, 1)
QUALIFY row_no <= 100
