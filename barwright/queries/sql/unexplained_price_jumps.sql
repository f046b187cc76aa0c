WITH moves AS (
  SELECT ticker, date, close, lag(date) OVER history AS prev_date, lag(close) OVER history AS prev_close
  FROM raw_market_prices WHERE isfinite(close) AND close > 0
  WINDOW history AS (PARTITION BY ticker ORDER BY date)
),
splits AS (SELECT DISTINCT * FROM corporate_actions WHERE action_type = 'split' AND isfinite(amount) AND amount > 0)
SELECT m.ticker, date, prev_date, coalesce(product(amount), 1) AS split_factor,
       close * split_factor / prev_close AS ratio
FROM moves m LEFT JOIN splits s ON s.ticker = m.ticker AND ex_date > prev_date AND ex_date <= date
GROUP BY m.ticker, date, prev_date, close, prev_close HAVING ratio > 1.25 OR ratio < 0.8
