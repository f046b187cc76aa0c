-- The months on which the volatility forecast is tested, each beside the month before.
WITH months AS (
  SELECT ticker, date_trunc('month', date)::DATE AS month, stddev_samp(r) * sqrt(252) AS volatility
  FROM ${shared/bar_returns} GROUP BY ALL HAVING count(*) >= 10
)
SELECT now.ticker, now.month, now.volatility AS actual, prior.volatility AS baseline
FROM months now
JOIN months prior ON prior.ticker = now.ticker AND prior.month = now.month - INTERVAL 1 MONTH
WHERE now.month >= DATE '2022-06-01'
