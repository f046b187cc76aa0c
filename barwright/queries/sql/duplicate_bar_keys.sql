SELECT min(feed_id) AS first_feed_id, download_id, date, ticker, count(*) AS copies,
       count(DISTINCT [open, high, low, close, adj_close, volume]) AS variants
FROM ${shared/rows_without_nan} GROUP BY ALL HAVING count(*) > 1
