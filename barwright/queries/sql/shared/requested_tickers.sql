-- The distinct non-null tickers of each logged download.
SELECT DISTINCT * FROM (SELECT download_id, unnest(tickers) AS ticker FROM downloads) WHERE ticker IS NOT NULL
