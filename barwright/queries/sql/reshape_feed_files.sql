WITH files AS (
  SELECT file_id,
         [string_split(line, ',') FOR line IN string_split_regex(body, '\r?\n') IF line <> ''] AS grid
  FROM feed_files
),
valid AS (SELECT * FROM files WHERE grid[1][1] = 'Price' AND grid[2][1] = 'Ticker' AND grid[3][1] = 'Date'),
header AS (
  SELECT file_id, unnest(grid[1]) AS measure, unnest(grid[2]) AS ticker, generate_subscripts(grid[2], 1) AS place
  FROM valid
),
places AS (
  SELECT file_id, ticker, measure, min(place) AS place FROM header WHERE place > 1 AND ticker <> '' GROUP BY ALL
),
lines AS (SELECT file_id, unnest(grid[4:]) AS cells, generate_subscripts(grid[4:], 1) AS line_no FROM valid),
cells AS (
  SELECT file_id, line_no, ticker, measure, cells[1] AS date_text,
         CASE WHEN measure IN ('Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume') THEN cells[place] END AS text,
         CASE WHEN regexp_matches(date_text, '^\d{4}-\d{2}-\d{2}') AND date_text NOT LIKE '0000%'
              THEN TRY_CAST(date_text[:10] AS DATE) END AS date,
         CASE WHEN regexp_full_match(text, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(text AS DOUBLE) END AS number
  FROM lines JOIN places USING (file_id)
)
SELECT file_id, line_no::INT AS line_no, date, ticker,
       max(number) FILTER (measure = 'Open') AS open, max(number) FILTER (measure = 'High') AS high,
       max(number) FILTER (measure = 'Low') AS low, max(number) FILTER (measure = 'Close') AS close,
       max(number) FILTER (measure = 'Adj Close') AS adj_close, max(number) FILTER (measure = 'Volume') AS volume,
       bool_or((date IS NULL AND date_text NOT IN ('', 'NaN'))
               OR (number IS NULL AND coalesce(text, '') NOT IN ('', 'NaN'))) AS malformed
FROM cells GROUP BY ALL
