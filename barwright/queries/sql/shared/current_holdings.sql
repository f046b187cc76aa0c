-- The positive, priced positions on the last stored date.
SELECT portfolio_id, ticker, price, sum(quantity) * price AS market_value
FROM (SELECT DISTINCT * EXCLUDE (price) FROM portfolio_trades)
JOIN (SELECT ticker, arg_max(adj_close, date) AS price FROM ${shared/usable_bars} GROUP BY ALL) USING (ticker)
WHERE trade_date <= (SELECT max(date) FROM raw_market_prices)
GROUP BY portfolio_id, ticker, price HAVING sum(quantity) > 0
