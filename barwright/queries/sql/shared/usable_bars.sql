-- Stored bars with a finite positive adjusted close.
SELECT ticker, date, adj_close FROM raw_market_prices WHERE isfinite(adj_close) AND adj_close > 0
