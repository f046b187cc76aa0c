WITH tests AS (
  SELECT feed_id, unnest([1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 13, 14, 15, 16]) AS rule_no, download_id, date, ticker,
         unnest([ticker IS NULL, date IS NULL, close IS NULL, adj_close IS NULL, volume IS NULL,
                 high < low, high < open, high < close, open < low, close < low,
                 volume < 0, open <= 0, low <= 0, adj_close <= 0]) AS broken
  FROM ${shared/rows_without_nan}
)
SELECT * EXCLUDE (broken) FROM tests WHERE broken
