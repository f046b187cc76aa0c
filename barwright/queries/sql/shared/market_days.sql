-- The stored dates, numbered, each with the one before.
SELECT date, row_number() OVER (ORDER BY date) AS day_no, lag(date) OVER (ORDER BY date) AS prev_date
FROM (SELECT DISTINCT date FROM raw_market_prices)
