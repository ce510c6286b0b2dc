-- uses: merge_split_records
WITH catches AS (
    FROM merge_split_records WHERE wnv_present IN (0, 1)
), species_codes AS (
    SELECT species, row_number() OVER (ORDER BY sum(wnv_present) / count(*) DESC, species)
        AS species_code
    FROM catches WHERE species IS NOT NULL GROUP BY species
), trap_codes AS (
    SELECT trap, row_number() OVER (ORDER BY sum(wnv_present) / count(*) DESC, trap) AS trap_code
    FROM catches GROUP BY trap
)
SELECT result_id, obs_date, species_code, trap_code, num_mosquitos,
    CASE WHEN num_mosquitos IS NULL THEN 1 WHEN num_mosquitos <= 0 THEN 0
         ELSE (num_mosquitos + 9) // 10 END AS row_weight,
    wnv_present
FROM catches LEFT JOIN species_codes USING (species) JOIN trap_codes USING (trap)
