SELECT * FROM raw_market_prices
UNION ALL
SELECT date, ticker, open, high, low, close, adj_close, TRY_CAST(volume AS BIGINT)
FROM ${shared/checked_rows} ANTI JOIN raw_market_prices USING (date, ticker)
WHERE valid AND date >= DATE '2020-01-01'
QUALIFY feed_id = min(feed_id) OVER (PARTITION BY date, ticker)
