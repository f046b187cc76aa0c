SELECT ticker, date_trunc('month', date)::DATE AS month, arg_min(open, date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, date) AS close, arg_max(adj_close, date) AS adj_close,
       sum(volume)::BIGINT AS volume, count(*) AS bars
FROM raw_market_prices WHERE isfinite(COLUMNS(['open', 'high', 'low', 'close', 'adj_close'])) GROUP BY ALL
