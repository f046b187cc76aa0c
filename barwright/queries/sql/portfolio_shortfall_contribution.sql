WITH holdings AS MATERIALIZED ${shared/current_holdings},
moves AS MATERIALIZED (SELECT * FROM holdings JOIN ${shared/bar_returns} USING (ticker)),
tails AS (
  SELECT portfolio_id, date, sum(market_value) AS covered, count(*) OVER (PARTITION BY portfolio_id) AS scenarios
  FROM moves GROUP BY portfolio_id, date
  QUALIFY scenarios >= 20 AND ceil(scenarios / 20)
    >= row_number() OVER (PARTITION BY portfolio_id ORDER BY sum(market_value * r) / sum(market_value), date)
),
shares AS (
  SELECT portfolio_id, ticker, -sum(market_value * r / covered / ceil(scenarios / 20)) AS share
  FROM moves JOIN tails USING (portfolio_id, date) GROUP BY ALL
)
SELECT portfolio_id, ticker, market_value,
       coalesce(share, 0) * sum(market_value) OVER (PARTITION BY portfolio_id) AS shortfall_contribution
FROM holdings LEFT JOIN shares USING (portfolio_id, ticker) WHERE portfolio_id IN (SELECT portfolio_id FROM tails)
