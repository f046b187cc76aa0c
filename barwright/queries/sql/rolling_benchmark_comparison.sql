SELECT ticker, date, price / lag(price, 63) OVER history - 1 AS security_return,
       market_price / lag(market_price, 63) OVER history - 1 AS benchmark_return,
       CASE WHEN min(m) OVER recent < max(m) OVER recent
            THEN covar_samp(r, m) OVER recent / var_samp(m) OVER recent END AS beta
FROM ${shared/benchmark_pairs}
WINDOW history AS (PARTITION BY ticker ORDER BY date), recent AS (PARTITION BY ticker ORDER BY date ROWS 62 PRECEDING)
QUALIFY row_number() OVER history > 63
