-- uses: csv_trap_records
SELECT * EXCLUDE (source, num_mosquitos, wnv_present), 1 AS num_mosquitos
FROM csv_trap_records
WHERE source = 'requests'
