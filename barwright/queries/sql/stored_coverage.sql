SELECT ticker, min(date) AS min_date, max(date) AS max_date, count(*) AS bars,
       (max(max(date)) OVER () - max(date))::INT AS days_behind
FROM raw_market_prices GROUP BY ticker
