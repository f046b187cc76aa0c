WITH days AS ${shared/market_days},
bars AS (
  SELECT * FROM raw_market_prices JOIN days USING (date)
  WHERE isfinite(close) AND close > 0 AND isfinite(adj_close) AND adj_close > 0
),
grid AS (
  SELECT ticker, date, day_no
  FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ALL)
  JOIN days ON date BETWEEN first_date AND last_date
)
SELECT grid.ticker, grid.date, bars.date AS price_date, close, adj_close,
       (grid.day_no - bars.day_no)::INT AS days_carried
FROM grid ASOF JOIN bars ON bars.ticker = grid.ticker AND bars.date <= grid.date
