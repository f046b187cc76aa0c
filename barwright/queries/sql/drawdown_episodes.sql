WITH bars AS ${shared/usable_bars},
peaks AS (SELECT * FROM bars QUALIFY adj_close = max(adj_close) OVER (PARTITION BY ticker ORDER BY date)),
spans AS (SELECT *, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS recovery_date FROM peaks)
SELECT peak.ticker, peak.date AS peak_date, first(bar.date ORDER BY bar.adj_close, bar.date) AS trough_date,
       recovery_date, min(bar.adj_close / peak.adj_close) - 1 AS drawdown, count(*) AS bars_under_water
FROM spans peak
JOIN bars bar ON bar.ticker = peak.ticker AND bar.date > peak.date AND bar.date < coalesce(recovery_date, 'infinity')
GROUP BY ALL HAVING drawdown <= -0.1
