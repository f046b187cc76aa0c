SELECT date, ticker, open, high, low, close, adj_close, TRY_CAST(volume AS BIGINT) AS volume, feed_id
FROM ${shared/checked_rows} WHERE valid QUALIFY feed_id = max(feed_id) OVER (PARTITION BY date, ticker)
