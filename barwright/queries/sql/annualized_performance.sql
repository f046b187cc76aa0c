WITH histories AS (
  SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) - 1 AS n_returns,
         arg_max(adj_close, date) / arg_min(adj_close, date) AS growth, stddev_samp(r) AS deviation
  FROM ${shared/usable_bars} LEFT JOIN ${shared/bar_returns} USING (ticker, date) GROUP BY ALL
)
SELECT ticker, first_date, last_date, n_returns, growth - 1 AS total_return,
       pow(growth, 365.25 / nullif(last_date - first_date, 0)) - 1 AS annualized_return,
       deviation * sqrt(252) AS volatility
FROM histories
