WITH long AS MATERIALIZED ${reshape_feed_files},
kept AS (
  SELECT file_id, date, ticker,
         round_even(COLUMNS(['open', 'high', 'low', 'close', 'adj_close']) * 1e6, 0) / 1e6, volume
  FROM long WHERE COLUMNS(*) IS NOT NULL
),
headers AS (
  SELECT file_id, count(DISTINCT ticker) AS tickers FROM long GROUP BY ALL HAVING NOT bool_or(malformed)
),
passing AS (
  SELECT file_id FROM kept JOIN headers USING (file_id) GROUP BY file_id, tickers
  HAVING count(DISTINCT ticker) = tickers AND count(*) = count(DISTINCT (date, ticker))
     AND bool_and(low > 0 AND adj_close > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
                  AND volume >= 0 AND volume = floor(volume) AND volume < pow(2, 63))
)
SELECT date, ticker, open, high, low, close, adj_close, TRY_CAST(volume AS BIGINT) AS volume, file_id
FROM kept SEMI JOIN passing USING (file_id) ANTI JOIN raw_market_prices USING (date, ticker)
QUALIFY file_id = min(file_id) OVER (PARTITION BY date, ticker)
