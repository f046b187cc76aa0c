-- The return of every usable bar but a ticker's first.
SELECT ticker, date, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r
FROM ${shared/usable_bars}
QUALIFY r IS NOT NULL
