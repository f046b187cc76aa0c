WITH closes AS (
  SELECT ticker, date, arg_max(close, feed_id) AS price FROM price_feed
  WHERE date IS NOT NULL AND ticker IS NOT NULL AND isfinite(close) AND close > 0 GROUP BY ALL
)
SELECT ticker, date AS last_date, price AS last_close, lag(date) OVER history AS prev_date,
       lag(price) OVER history AS prev_close, price / prev_close - 1 AS day_change
FROM closes WINDOW history AS (PARTITION BY ticker ORDER BY date) QUALIFY lead(date) OVER history IS NULL
