WITH bars AS ${shared/usable_bars},
days AS (
  SELECT portfolio_id, benchmark_ticker, date, prev_date, r
  FROM ${shared/portfolio_returns} JOIN portfolios USING (portfolio_id) JOIN ${shared/market_days} USING (date)
),
paired AS (
  SELECT portfolio_id, r, now.adj_close / prior.adj_close - 1 AS m
  FROM days
  ASOF JOIN bars now ON now.ticker = benchmark_ticker AND now.date <= days.date
  ASOF JOIN bars prior ON prior.ticker = benchmark_ticker AND prior.date <= prev_date
),
totals AS (
  SELECT portfolio_id, count(*) AS n_days, product(1 + r) - 1 AS own, product(1 + m) - 1 AS market,
         stddev_samp(r - m) * sqrt(252) AS spread
  FROM paired GROUP BY ALL HAVING count(*) >= 2
)
SELECT portfolio_id, n_days, if(abs(own) < 1e-9, 0, own) AS portfolio_return,
       if(abs(market) < 1e-9, 0, market) AS benchmark_return, if(spread < 1e-9, 0, spread) AS tracking_error
FROM totals
