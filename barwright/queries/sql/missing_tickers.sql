SELECT download_id, ticker, count(feed_id) AS rows_landed
FROM ${shared/requested_tickers}
ANTI JOIN ${shared/complete_rows} USING (download_id, ticker)
LEFT JOIN price_feed USING (download_id, ticker)
GROUP BY ALL
