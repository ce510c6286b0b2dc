SELECT result_id, year(obs_date)::int AS obs_year, month(obs_date)::int AS obs_month,
    day(obs_date)::int AS obs_day, dayofyear(obs_date)::int AS day_of_year,
    week(obs_date)::int AS iso_week,
    (1 + isodow(obs_date) - isodow(new_year) + 7 * (week(obs_date) - week(new_year)))::int
        AS week_based_day
FROM (SELECT *, make_date(year(obs_date), 1, 1) AS new_year FROM trap_results)
