SELECT * EXCLUDE (download_id) FROM ${shared/rows_without_nan}
WHERE date >= DATE '2020-01-01' AND date < DATE '2023-01-03'
  AND ticker IN (SELECT ticker FROM securities WHERE active)
