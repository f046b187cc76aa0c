-- The positive, priced positions of the previous market day, with both days' prices.
WITH positions AS MATERIALIZED ${shared/daily_positions}
SELECT now.portfolio_id, now.ticker, now.date, prior.position, prior.price AS old_price, now.price
FROM positions now
JOIN ${shared/market_days} day ON day.date = now.date
JOIN positions prior
  ON prior.portfolio_id = now.portfolio_id AND prior.ticker = now.ticker AND prior.date = day.prev_date
WHERE prior.position > 0 AND prior.price IS NOT NULL
