WITH deliveries AS (
  SELECT *, [open, high, low, close, adj_close, volume] AS measures,
         measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY date, ticker ORDER BY feed_id) AS opens
  FROM ${shared/rounded_rows}
),
numbered AS (
  SELECT *, (sum(opens::INT) OVER (PARTITION BY date, ticker ORDER BY feed_id))::INT AS version
  FROM deliveries
)
SELECT date, ticker, version, min(feed_id) AS from_feed_id,
       lead(min(feed_id)) OVER (PARTITION BY date, ticker ORDER BY version) AS to_feed_id,
       count(*) AS deliveries, min(close) AS close, min(adj_close) AS adj_close, min(volume) AS volume
FROM numbered GROUP BY date, ticker, version
