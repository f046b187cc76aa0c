WITH batch AS (SELECT * FROM securities LEFT JOIN ${shared/source_bars} USING (ticker) WHERE active)
SELECT date, ticker, open, high, low, close, adj_close, TRY_CAST(volume AS BIGINT) AS volume
FROM batch WHERE NOT EXISTS (FROM batch WHERE valid IS NOT TRUE)
