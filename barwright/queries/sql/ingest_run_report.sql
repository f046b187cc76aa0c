WITH batches AS (
  SELECT plan.start_date, min(list_position) AS list_position, count(DISTINCT ticker) AS tickers,
         count(feed_id) AS rows_offered, count(*) FILTER (NOT is_stored) AS rows_new,
         min(CASE WHEN feed_id IS NULL THEN 12 ELSE failed_rule END) AS lowest_rule
  FROM ${plan_start_dates} plan
  JOIN securities USING (ticker)
  LEFT JOIN ${shared/offered_bars} USING (ticker)
  GROUP BY ALL
),
ordered AS (SELECT *, row_number() OVER (ORDER BY list_position, start_date)::INT AS run_order FROM batches),
stops AS (SELECT *, min(run_order) FILTER (lowest_rule IS NOT NULL) OVER () AS stop FROM ordered)
SELECT start_date, run_order, tickers,
       CASE WHEN run_order = stop THEN 'rejected' WHEN run_order > stop THEN 'skipped' ELSE 'loaded' END AS status,
       rows_offered, CASE WHEN status = 'loaded' THEN rows_new ELSE 0 END AS rows_inserted,
       CASE WHEN status = 'rejected' THEN lowest_rule END AS failed_rule
FROM stops
