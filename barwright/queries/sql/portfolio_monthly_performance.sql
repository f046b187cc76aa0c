WITH months AS (
  SELECT portfolio_id, date_trunc('month', date)::DATE AS month, count(*) AS n_days, product(1 + r) - 1 AS gain
  FROM ${shared/portfolio_returns} GROUP BY ALL
),
totals AS (SELECT *, product(1 + gain) OVER (PARTITION BY portfolio_id ORDER BY month) - 1 AS total FROM months)
SELECT portfolio_id, month, n_days, if(abs(gain) < 1e-9, 0, gain) AS monthly_return,
       if(abs(total) < 1e-9, 0, total) AS since_inception
FROM totals
