SELECT date, ticker, open, high, low, close, adj_close, volume, feed_id
FROM ${shared/rounded_rows}
WHERE feed_id IN (SELECT feed_id FROM price_feed WHERE fetched_at <= TIMESTAMP '2022-12-15 19:00:00')
QUALIFY feed_id = max(feed_id) OVER (PARTITION BY date, ticker)
