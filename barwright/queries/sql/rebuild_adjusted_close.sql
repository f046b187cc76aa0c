WITH bars AS (SELECT ticker, date, close FROM raw_market_prices WHERE isfinite(close) AND close > 0),
steps AS (
  SELECT a.ticker, ex_date,
         CASE WHEN action_type = 'split' THEN 1 / amount
              WHEN action_type = 'dividend' AND amount < close THEN 1 - amount / close END AS step
  FROM (SELECT DISTINCT * FROM corporate_actions WHERE isfinite(amount) AND amount > 0) a
  ASOF LEFT JOIN bars ON bars.ticker = a.ticker AND bars.date < a.ex_date
)
SELECT bars.ticker, date, coalesce(product(step), 1) AS factor, close * factor AS rebuilt_adj_close
FROM bars LEFT JOIN steps ON steps.ticker = bars.ticker AND ex_date > date GROUP BY bars.ticker, date, close
