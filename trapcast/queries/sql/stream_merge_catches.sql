-- uses: merge_split_records
SELECT * EXCLUDE (latitude, longitude) FROM merge_split_records
