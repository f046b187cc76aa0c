SELECT f.download_id, count(*) AS rows_landed, count(*) - count(kept.feed_id) AS rows_incomplete,
       count(kept.feed_id) AS rows_kept, count(DISTINCT kept.ticker) AS tickers_kept
FROM price_feed f LEFT JOIN ${shared/complete_rows} kept ON kept.feed_id = f.feed_id GROUP BY ALL
