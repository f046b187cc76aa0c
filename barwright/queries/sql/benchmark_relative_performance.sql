SELECT ticker, benchmark_ticker, count(r) AS n_returns,
       arg_max(price, date) / arg_min(price, date)
         - arg_max(market_price, date) / arg_min(market_price, date) AS excess_return,
       CASE WHEN min(m) < max(m) THEN covar_samp(r, m) / var_samp(m) END AS beta,
       (avg(r) - beta * avg(m)) * 252 AS alpha, stddev_samp(r - m) * sqrt(252) AS tracking_error
FROM ${shared/benchmark_pairs} GROUP BY ticker, benchmark_ticker HAVING count(r) >= 20
