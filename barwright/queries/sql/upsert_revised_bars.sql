WITH source AS (
  SELECT date, ticker, open, high, low, close, adj_close, TRY_CAST(volume AS BIGINT) AS volume
  FROM ${shared/source_bars} WHERE valid
),
differing AS (FROM source EXCEPT FROM raw_market_prices)
SELECT *, 'unchanged' AS change FROM raw_market_prices ANTI JOIN differing USING (date, ticker)
UNION ALL SELECT *, 'updated' FROM differing SEMI JOIN raw_market_prices USING (date, ticker)
UNION ALL SELECT *, 'inserted' FROM differing ANTI JOIN raw_market_prices USING (date, ticker)
