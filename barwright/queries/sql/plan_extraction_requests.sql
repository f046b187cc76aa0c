WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY start_date ORDER BY list_position, ticker) AS place
  FROM ${plan_start_dates} JOIN securities USING (ticker) WHERE active
)
SELECT start_date, (place + 99) // 100 AS request_no, count(*) AS ticker_count,
       string_agg(ticker, ',' ORDER BY place) AS tickers
FROM numbered GROUP BY ALL
