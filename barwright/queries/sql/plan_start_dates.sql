WITH source AS (SELECT ticker, min(date) AS first_source FROM ${shared/source_bars} GROUP BY ALL),
store AS (SELECT ticker, min(date) AS first_stored, max(date) AS last_stored FROM raw_market_prices GROUP BY ALL)
SELECT ticker,
       CASE WHEN first_stored IS NULL OR first_stored > first_source THEN DATE '2020-01-01'
            ELSE last_stored END AS start_date,
       CASE WHEN first_stored IS NULL THEN 'new' WHEN first_source IS NULL THEN 'no_source'
            WHEN first_stored > first_source THEN 'backfill' ELSE 'incremental' END AS reason
FROM securities LEFT JOIN source USING (ticker) LEFT JOIN store USING (ticker)
