-- Every traded ticker's position and latest price on each market day since its first trade.
WITH positions AS (
  SELECT portfolio_id, ticker, day.date, sum(quantity)::BIGINT AS position
  FROM (SELECT DISTINCT * FROM portfolio_trades) JOIN ${shared/market_days} day ON trade_date <= day.date
  GROUP BY ALL
)
SELECT p.*, bar.adj_close AS price
FROM positions p ASOF LEFT JOIN ${shared/usable_bars} bar ON bar.ticker = p.ticker AND bar.date <= p.date
