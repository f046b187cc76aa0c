WITH levels AS ${shared/monthly_levels},
changes AS (
  SELECT now.series_code, now.month, round(now.level - prior.level, 6) AS step
  FROM levels now
  JOIN levels prior ON prior.series_code = now.series_code AND prior.month = now.month - INTERVAL 1 MONTH
  WHERE now.series_code IN ('POLICY_RATE', 'LONG_YIELD', 'JOBLESS_RATE', 'PRICE_INDEX')
)
SELECT ticker, series_code, count(*) AS n_months,
       CASE WHEN min(step) < max(step) AND min(r) < max(r) THEN corr(r, step) END AS correlation,
       CASE WHEN min(step) < max(step) THEN regr_slope(r, step) END AS slope
FROM ${shared/monthly_returns} JOIN changes USING (month) GROUP BY ALL HAVING count(*) >= 12
