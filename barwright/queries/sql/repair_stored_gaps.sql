SELECT date, ticker, open, high, low, close, adj_close, TRY_CAST(volume AS BIGINT) AS volume
FROM ${shared/source_bars} JOIN ${stored_coverage} USING (ticker) ANTI JOIN raw_market_prices USING (date, ticker)
WHERE valid AND date > min_date AND date < max_date
