WITH cells AS (
  UNPIVOT (SELECT row_number() OVER () AS row_no, * FROM wide_feed)
  ON COLUMNS('.*__.*') INTO NAME label VALUE cell
),
named AS (
  SELECT row_no, pull_id, date::DATE AS date, upper(split_part(label, '__', 2)) AS ticker,
         split_part(label, '__', 1) AS measure,
         CASE WHEN measure = 'volume' THEN cell ELSE round_even(cell * 1e6, 0) / 1e6 END AS number
  FROM cells WHERE date IS NOT NULL AND NOT isnan(cell)
),
bars AS (
  SELECT pull_id, date, ticker,
         max(number) FILTER (measure = 'open') AS open, max(number) FILTER (measure = 'high') AS high,
         max(number) FILTER (measure = 'low') AS low, max(number) FILTER (measure = 'close') AS close,
         max(number) FILTER (measure = 'adj_close') AS adj_close, max(number) FILTER (measure = 'volume') AS volume
  FROM named GROUP BY row_no, pull_id, date, ticker HAVING count(*) = 6
)
SELECT * REPLACE (TRY_CAST(volume AS BIGINT) AS volume) FROM bars
WHERE pull_id NOT IN (
  SELECT pull_id FROM bars WHERE volume <> floor(volume) OR volume >= pow(2, 63) OR volume < -pow(2, 63)
)
