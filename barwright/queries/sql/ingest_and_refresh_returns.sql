WITH rebuilt AS (
  SELECT ticker, date, lag(date) OVER history AS prev_date, adj_close / lag(adj_close) OVER history - 1 AS r
  FROM ${ingest_market_prices} WHERE isfinite(adj_close) AND adj_close > 0
  WINDOW history AS (PARTITION BY ticker ORDER BY date)
)
SELECT now.ticker, now.date, r AS daily_return,
       CASE WHEN was.date IS NULL THEN 'inserted'
            WHEN was.prev_date IS DISTINCT FROM now.prev_date THEN 'updated' ELSE 'unchanged' END AS change
FROM rebuilt now LEFT JOIN ${daily_returns} was ON was.ticker = now.ticker AND was.date = now.date
