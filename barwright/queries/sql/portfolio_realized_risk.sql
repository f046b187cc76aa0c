WITH paths AS (
  SELECT *, product(1 + r) OVER (PARTITION BY portfolio_id ORDER BY date) AS wealth FROM ${shared/portfolio_returns}
),
falls AS (
  SELECT *, wealth / greatest(1, max(wealth) OVER (PARTITION BY portfolio_id ORDER BY date)) - 1 AS fall FROM paths
)
SELECT portfolio_id, count(*) AS n_days, stddev_samp(r) * sqrt(252) AS volatility,
       sqrt(avg(if(r < 0, r * r, 0)) * 252) AS downside_deviation, min(r) AS worst_day,
       if(min(fall) > -1e-9, 0, min(fall)) AS max_drawdown
FROM falls GROUP BY ALL HAVING count(*) >= 20
