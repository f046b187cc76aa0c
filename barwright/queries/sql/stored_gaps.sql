WITH carried AS (
  SELECT ticker, day.date, bar.date AS own_date
  FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM raw_market_prices GROUP BY ALL)
  JOIN ${shared/market_days} day ON day.date BETWEEN first_date AND last_date
  LEFT JOIN raw_market_prices bar USING (ticker, date)
),
islands AS (SELECT *, count(own_date) OVER (PARTITION BY ticker ORDER BY date) AS island FROM carried)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days
FROM islands WHERE own_date IS NULL GROUP BY ticker, island
