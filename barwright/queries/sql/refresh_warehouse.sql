WITH months AS MATERIALIZED (
  SELECT ticker, date_trunc('month', date)::DATE AS month, last_day(date) AS month_end,
         count(*) AS bars, arg_max(adj_close, date) AS price
  FROM ${ingest_market_prices} WHERE isfinite(adj_close) AND adj_close > 0 GROUP BY ALL
),
rates AS (FROM ${ingest_economic_indicators} WHERE series_code = 'POLICY_RATE')
SELECT m.ticker, m.month, m.bars, m.price / prior.price - 1 AS monthly_return, rates.reading AS policy_rate,
       q.period_end, q.revenue, q.net_income
FROM months m
LEFT JOIN months prior ON prior.ticker = m.ticker AND prior.month = m.month - INTERVAL 1 MONTH
ASOF LEFT JOIN rates ON m.month_end >= rates.obs_date
ASOF LEFT JOIN ${ingest_company_fundamentals} q ON q.ticker = m.ticker AND m.month_end >= q.period_end
