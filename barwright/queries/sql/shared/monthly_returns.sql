-- Returns between the last usable bars of consecutive months.
WITH ends AS (
  SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(adj_close, date) AS price
  FROM ${shared/usable_bars} GROUP BY ALL
)
SELECT now.ticker, now.month, now.price / prior.price - 1 AS r
FROM ends now JOIN ends prior ON prior.ticker = now.ticker AND prior.month = now.month - INTERVAL 1 MONTH
