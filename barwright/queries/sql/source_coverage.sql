SELECT ticker, min(date) AS source_min_date, max(date) AS source_max_date, count(date) AS source_days
FROM securities LEFT JOIN ${shared/source_bars} USING (ticker) GROUP BY ALL
