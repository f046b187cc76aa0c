WITH rates AS (
  SELECT date, last(reading ORDER BY obs_date, released_on, obs_id) / 25200 AS rate
  FROM ${shared/market_days} JOIN ${shared/numeric_releases} ON released_on <= date
  WHERE series_code = 'POLICY_RATE' GROUP BY date
)
SELECT ticker, count(*) AS n_returns, avg(r - rate) / nullif(stddev_samp(r), 0) * sqrt(252) AS sharpe,
       avg(r - rate) / nullif(sqrt(avg(pow(least(r - rate, 0), 2))), 0) * sqrt(252) AS sortino
FROM ${shared/bar_returns} JOIN rates USING (date) GROUP BY ticker HAVING count(*) >= 20
