WITH days AS (
  SELECT ticker, accepted, unnest(range(start_date, end_date, INTERVAL 1 DAY))::DATE AS date
  FROM ${shared/requested_tickers} JOIN downloads USING (download_id) JOIN ${replay_downloads} USING (download_id)
),
unanswered AS (
  SELECT ticker, date, date - (row_number() OVER (PARTITION BY ticker ORDER BY date))::INT AS island
  FROM days GROUP BY ticker, date HAVING NOT bool_or(accepted)
)
SELECT ticker, min(date) AS start_date, max(date) + 1 AS end_date FROM unanswered GROUP BY ticker, island
