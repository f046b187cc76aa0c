SELECT *, year(date)::INT AS year FROM raw_market_prices
