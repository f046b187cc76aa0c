SELECT DISTINCT trade_id, portfolio_id, t.ticker, quantity, trade_date, price,
       low * adj_close / close AS day_low, high * adj_close / close AS day_high,
       price / least(greatest(price, day_low), day_high) - 1 AS deviation
FROM portfolio_trades t JOIN raw_market_prices bar ON bar.ticker = t.ticker AND bar.date = trade_date
WHERE isfinite(price) AND isfinite(low + high + close + adj_close) AND least(low, high, close, adj_close) > 0
  AND abs(deviation) > 0.005
