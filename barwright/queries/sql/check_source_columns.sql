WITH split AS (
  SELECT file_id, [string_split(line, ',') FOR line IN regexp_split_to_array(body, '\r?\n') IF line != ''] AS lines,
         ['Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'] AS required
  FROM feed_files
),
headers AS (
  SELECT file_id, required,
         [[lines[1][i], lines[2][i]] FOR i IN generate_series(2, len(lines[1]))
          IF lines[1][i] != '' AND lines[2][i] != ''] AS pairs
  FROM split WHERE lines[1][1] = 'Price' AND lines[2][1] = 'Ticker' AND lines[3][1] = 'Date'
),
named AS (
  SELECT *, list_sort(list_distinct([p[1] FOR p IN pairs])) AS measures, list_distinct([p[2] FOR p IN pairs]) AS tickers
  FROM headers
),
checked AS (
  SELECT file_id,
         coalesce(array_to_string([m FOR m IN required IF NOT list_contains(measures, m)], ','), '') AS missing_measures,
         coalesce(array_to_string([m FOR m IN measures IF NOT list_contains(required, m)], ','), '') AS extra_measures,
         len([t FOR t IN tickers IF len([m FOR m IN required IF list_contains(pairs, [m, t])]) < 6]) AS partial_tickers
  FROM named
)
SELECT file_id,
       CASE WHEN missing_measures = '' THEN 'accepted' WHEN missing_measures != '' THEN 'refused'
            ELSE 'no_header' END AS status,
       missing_measures, extra_measures, partial_tickers
FROM feed_files LEFT JOIN checked USING (file_id)
