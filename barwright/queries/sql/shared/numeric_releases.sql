-- Each economic release with a plain decimal reading, once.
SELECT DISTINCT obs_id, series_code, obs_date, released_on, TRY_CAST(trim(reading) AS DOUBLE) AS reading
FROM econ_observations WHERE regexp_full_match(reading, ' *[+-]?[0-9]+(\.[0-9]+)? *')
