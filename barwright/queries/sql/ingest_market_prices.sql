WITH offered AS MATERIALIZED ${shared/offered_bars},
universe AS (SELECT * FROM ${plan_start_dates} JOIN securities USING (ticker) WHERE active),
verdicts AS (
  SELECT u.start_date, min(list_position) AS list_position, bool_and(coalesce(valid, false)) AS passes
  FROM universe u LEFT JOIN offered USING (ticker) GROUP BY ALL
),
loaded AS (SELECT start_date FROM verdicts QUALIFY bool_and(passes) OVER (ORDER BY list_position, start_date))
SELECT * FROM raw_market_prices
UNION ALL
SELECT date, ticker, open, high, low, close, adj_close, TRY_CAST(volume AS BIGINT)
FROM offered
WHERE NOT is_stored AND ticker IN (SELECT ticker FROM universe) AND start_date IN (FROM loaded)
