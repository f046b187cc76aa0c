WITH described AS (
  SELECT ticker, r, year(date)::INT AS year, coalesce(asset_class, 'unknown') AS asset_class,
         coalesce(sector, 'unknown') AS sector
  FROM ${shared/bar_returns} LEFT JOIN securities USING (ticker)
),
levels AS (
  SELECT 'sector' AS level, * FROM described
  UNION ALL SELECT 'class', * REPLACE ('all' AS sector) FROM described
  UNION ALL SELECT 'market', * REPLACE ('all' AS asset_class, 'all' AS sector) FROM described
)
SELECT level, year, asset_class, sector, count(DISTINCT ticker) AS tickers, count(*) AS n_returns,
       count(*) FILTER (r > 0) AS advances, count(*) FILTER (r < 0) AS declines, avg(r) AS mean_return
FROM levels GROUP BY ALL
