SELECT series_code, obs_date, last(r.reading ORDER BY r.released_on, obs_id) AS reading,
       max(r.released_on) AS released_on, first(r.reading ORDER BY r.released_on, obs_id) AS first_reading,
       count(*) AS releases
FROM ${shared/numeric_releases} r GROUP BY ALL
