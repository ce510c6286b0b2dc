-- uses: canonical_trap_ids
SELECT 'result_flags' AS check_name, species AS category, count(*) AS row_count
FROM trap_results ANTI JOIN species_flags USING (species)
GROUP BY species
UNION ALL
SELECT 'request_flags', species, count(*)
FROM trap_requests ANTI JOIN species_flags USING (species)
GROUP BY species
UNION ALL
SELECT 'request_species_code', species, count(*)
FROM trap_requests ANTI JOIN trap_results USING (species)
WHERE species IS DISTINCT FROM 'UNSPECIFIED CULEX'
GROUP BY species
UNION ALL
SELECT 'request_trap_code', trap, request_count FROM canonical_trap_ids WHERE NOT known
