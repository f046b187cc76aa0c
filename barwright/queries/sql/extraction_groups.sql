SELECT start_date, count(*) AS ticker_count, string_agg(ticker, ',' ORDER BY list_position, ticker) AS tickers
FROM ${plan_start_dates} JOIN securities USING (ticker) WHERE active GROUP BY ALL
