SELECT ticker, date, lag(date) OVER history AS prev_date,
       adj_close / lag(adj_close) OVER history - 1 AS daily_return,
       ln(adj_close / lag(adj_close) OVER history) AS log_return
FROM ${shared/usable_bars} WINDOW history AS (PARTITION BY ticker ORDER BY date)
