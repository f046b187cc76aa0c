WITH ends AS (
  SELECT ticker, max(date) AS date, arg_max(close, date) AS close
  FROM raw_market_prices WHERE isfinite(close) AND close > 0 GROUP BY ticker, date_trunc('month', date)
),
known AS (
  SELECT e.ticker, date, close, concept, period_end, last(amount ORDER BY filed_on, fact_id) AS amount,
         row_number() OVER (PARTITION BY e.ticker, date, concept ORDER BY period_end DESC) AS age
  FROM ends e JOIN company_facts f ON f.ticker = e.ticker AND filed_on <= date AND isfinite(f.amount)
  GROUP BY e.ticker, date, close, concept, period_end
),
figures AS (
  SELECT ticker, date, close, max(amount) FILTER (concept = 'shares' AND age = 1) AS shares,
         max(amount) FILTER (concept = 'equity' AND age = 1) AS equity,
         sum(amount) FILTER (concept = 'net_income' AND age <= 4) AS earnings,
         max(period_end) FILTER (concept = 'net_income' AND age = 1)
           - max(period_end) FILTER (concept = 'net_income' AND age = 4) AS span
  FROM known GROUP BY ALL
)
SELECT ticker, date, close * shares AS market_cap,
       CASE WHEN span <= 300 AND earnings > 0 THEN market_cap / earnings END AS price_to_earnings,
       CASE WHEN equity > 0 THEN market_cap / equity END AS price_to_book
FROM figures WHERE shares > 0
