-- Each series' latest reading per month.
SELECT series_code, date_trunc('month', obs_date)::DATE AS month,
       last(reading ORDER BY obs_date, released_on, obs_id) AS level
FROM ${shared/numeric_releases} GROUP BY ALL
