-- uses: load_results_csv
SELECT file_name, count(obs_date) AS accepted_lines,
    count(*) FILTER (line_no > 1) - accepted_lines AS rejected_lines,
    count(*) FILTER (wnv_present = 1) AS positives,
    coalesce(sum(num_mosquitos), 0)::bigint AS num_mosquitos
FROM results_csv LEFT JOIN load_results_csv USING (file_name, line_no)
GROUP BY file_name
