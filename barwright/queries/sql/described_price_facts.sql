-- The star schema's facts with their attributes, less the security key, whose value is free.
SELECT ticker, date, strftime(date, '%Y%m%d')::INT AS date_key, year(date)::INT AS year,
       quarter(date)::INT AS quarter,
       date = max(date) OVER (PARTITION BY date_trunc('month', date)) AS is_month_end,
       list_position IS NOT NULL AS listed, coalesce(asset_class, 'unknown') AS asset_class,
       close, adj_close, volume
FROM raw_market_prices LEFT JOIN securities USING (ticker)
