WITH ends AS MATERIALIZED (
  SELECT ticker, date_trunc('month', date)::DATE AS month, arg_max(adj_close, date) AS price
  FROM ${shared/usable_bars} GROUP BY ALL
),
members AS MATERIALIZED (
  SELECT p1.ticker, (p1.month + INTERVAL 1 MONTH)::DATE AS month, coalesce(p0.price / p1.price - 1, 0) AS r,
         (5 * (row_number() OVER (PARTITION BY p1.month ORDER BY p2.price / p13.price DESC, p1.ticker) - 1)
          // count(*) OVER (PARTITION BY p1.month) + 1)::INT AS quintile
  FROM ends p1
  JOIN ends p2 ON p2.ticker = p1.ticker AND p2.month = p1.month - INTERVAL 1 MONTH
  JOIN ends p13 ON p13.ticker = p1.ticker AND p13.month = p1.month - INTERVAL 12 MONTH
  LEFT JOIN ends p0 ON p0.ticker = p1.ticker AND p0.month = p1.month + INTERVAL 1 MONTH
  WHERE p1.month + INTERVAL 1 MONTH <= (SELECT max(date) FROM raw_market_prices)
),
fifths AS (
  SELECT m.month, m.quintile, count(*) AS holdings, avg(m.r) AS r,
         product(1 + avg(m.r)) OVER (PARTITION BY m.quintile ORDER BY m.month) - 1 AS total,
         (count(*) - count(old.ticker)) / count(*) AS turnover
  FROM members m
  LEFT JOIN members old
    ON old.ticker = m.ticker AND old.quintile = m.quintile AND old.month = m.month - INTERVAL 1 MONTH
  GROUP BY m.month, m.quintile
)
SELECT month, quintile, holdings, if(abs(r) < 1e-9, 0, r) AS monthly_return,
       if(abs(total) < 1e-9, 0, total) AS cumulative_return, turnover
FROM fifths
