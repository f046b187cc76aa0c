-- Each security beside its benchmark on shared dates, with both returns since the date before.
WITH bars AS ${shared/usable_bars}
SELECT s.ticker, s.benchmark_ticker, own.date, own.adj_close AS price, market.adj_close AS market_price,
       own.adj_close / lag(own.adj_close) OVER history - 1 AS r,
       market.adj_close / lag(market.adj_close) OVER history - 1 AS m
FROM securities s
JOIN bars own ON own.ticker = s.ticker
JOIN bars market ON market.ticker = s.benchmark_ticker AND market.date = own.date
WHERE s.benchmark_ticker <> s.ticker
WINDOW history AS (PARTITION BY s.ticker ORDER BY own.date)
