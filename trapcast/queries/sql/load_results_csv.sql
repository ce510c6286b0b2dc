-- uses: csv_trap_records
SELECT * EXCLUDE (source, id_text)
FROM csv_trap_records
WHERE source = 'results' AND num_mosquitos IS NOT NULL AND wnv_present IS NOT NULL
