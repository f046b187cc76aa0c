WITH holdings AS (SELECT *, sum(market_value) OVER (PARTITION BY portfolio_id) AS total FROM ${shared/current_holdings}),
losses AS (
  SELECT portfolio_id, max(total) AS worth, -worth * sum(market_value * r) / sum(market_value) AS loss
  FROM holdings JOIN ${shared/bar_returns} USING (ticker) GROUP BY portfolio_id, date
),
tails AS (
  SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS scenarios FROM losses
  QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY loss DESC) <= ceil(scenarios / 20)
)
SELECT portfolio_id, scenarios, max(worth) AS market_value, min(loss) AS var_95, avg(loss) AS expected_shortfall
FROM tails WHERE scenarios >= 20 GROUP BY ALL
