WITH bars AS ${shared/usable_bars}
SELECT now.ticker, now.date,
       now.adj_close / first(now.adj_close) OVER (PARTITION BY now.ticker ORDER BY now.date) - 1 AS cumulative_return,
       coalesce(now.adj_close / base.adj_close - 1, cumulative_return) AS ytd_return
FROM bars now ASOF LEFT JOIN bars base ON base.ticker = now.ticker AND base.date < date_trunc('year', now.date)::DATE
