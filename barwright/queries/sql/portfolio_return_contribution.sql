WITH days AS (
  SELECT *, position * (price - old_price) / sum(position * old_price) OVER (PARTITION BY portfolio_id, date) AS part
  FROM ${shared/overnight_holdings}
)
SELECT portfolio_id, year(date)::INT AS year, ticker, count(*) AS days_held,
       if(abs(sum(part)) < 1e-9, 0, sum(part)) AS contribution
FROM days GROUP BY ALL
