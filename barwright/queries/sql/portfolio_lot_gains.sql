WITH ranges AS MATERIALIZED (
  SELECT *, sign(quantity) AS side,
         sum(abs(quantity::HUGEINT)) OVER (PARTITION BY portfolio_id, ticker, sign(quantity)
                                           ORDER BY trade_date, trade_id) AS high,
         high - abs(quantity::HUGEINT) AS low
  FROM (SELECT DISTINCT * FROM portfolio_trades WHERE quantity != 0)
),
matches AS MATERIALIZED (
  SELECT a.trade_id, b.trade_id AS other_id, b.trade_date - a.trade_date AS days_held, b.price AS exit_price,
         (a.trade_date, a.trade_id) < (b.trade_date, b.trade_id) AS opens,
         least(a.high, b.high) - greatest(a.low, b.low) AS shares
  FROM ranges a JOIN ranges b USING (portfolio_id, ticker)
  WHERE a.side != b.side AND a.low < b.high AND b.low < a.high
),
lots AS (
  SELECT trade_id, other_id, days_held, exit_price, shares FROM matches WHERE opens
  UNION ALL
  SELECT trade_id, NULL, NULL, latest, high - low - coalesce(matched, 0)
  FROM ranges
  LEFT JOIN (SELECT trade_id, sum(shares) AS matched FROM matches GROUP BY ALL) USING (trade_id)
  LEFT JOIN (SELECT ticker, arg_max(adj_close, date) AS latest FROM ${shared/usable_bars} GROUP BY ALL) USING (ticker)
)
SELECT portfolio_id, ticker, trade_id AS open_trade_id,
       (row_number() OVER (PARTITION BY trade_id ORDER BY days_held NULLS LAST, other_id))::INT AS lot_no,
       other_id AS close_trade_id, (side * shares)::BIGINT AS quantity, days_held::INT AS days_held,
       CASE WHEN isfinite(price) AND isfinite(exit_price) THEN side * shares * (exit_price - price) END AS gain
FROM lots JOIN ranges USING (trade_id)
WHERE shares > 0
