WITH landed AS (SELECT download_id, count(*) AS n FROM price_feed GROUP BY ALL),
asked AS (SELECT download_id, count(*) AS n FROM ${shared/requested_tickers} GROUP BY ALL),
lacking AS (SELECT download_id, count(*) AS n FROM ${missing_tickers} GROUP BY ALL)
SELECT download_id, coalesce(asked.n, 0) AS tickers_requested,
       tickers_requested - coalesce(lacking.n, 0) AS tickers_delivered, coalesce(landed.n, 0) AS rows_landed,
       CASE WHEN requested_at IS NULL THEN 'unlogged' WHEN tickers_delivered = tickers_requested THEN 'complete'
            WHEN tickers_delivered = 0 THEN 'empty' ELSE 'partial' END AS status
FROM downloads
FULL JOIN landed USING (download_id)
LEFT JOIN asked USING (download_id)
LEFT JOIN lacking USING (download_id)
