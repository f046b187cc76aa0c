WITH bars AS (
  SELECT *, max(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS peak, adj_close / peak - 1 AS drawdown
  FROM ${shared/usable_bars}
),
troughs AS (
  SELECT ticker, drawdown, peak, CASE WHEN drawdown < 0 THEN date END AS trough_date
  FROM bars QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown, date) = 1
)
SELECT ticker, t.drawdown AS max_drawdown,
       max(date) FILTER (date < trough_date AND adj_close = bars.peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND adj_close >= t.peak) AS recovery_date
FROM troughs t JOIN bars USING (ticker) GROUP BY ALL
