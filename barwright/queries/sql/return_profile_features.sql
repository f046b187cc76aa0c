-- The two features by which securities are sorted into profiles.
SELECT ticker, avg(r) * 252 AS mean_return, stddev_samp(r) * sqrt(252) AS volatility
FROM ${shared/bar_returns} GROUP BY ticker HAVING count(*) >= 60
