WITH islands AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
            - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS island
  FROM raw_market_prices WHERE isfinite(close)
)
SELECT ticker, min(date) AS run_start, max(date) AS run_end, close, count(*) AS bars,
       count(*) FILTER (volume = 0) AS zero_volume_bars
FROM islands GROUP BY ticker, close, island HAVING count(*) >= 5
