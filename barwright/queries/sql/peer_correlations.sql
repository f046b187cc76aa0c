WITH peers AS (SELECT ticker, peer_group_id, date, r FROM ${shared/bar_returns} JOIN securities USING (ticker))
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, peer_group_id, count(*) AS n_days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN covar_samp(a.r, b.r) ELSE 0 END AS covariance,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM peers a JOIN peers b USING (peer_group_id, date) WHERE a.ticker < b.ticker GROUP BY ALL HAVING count(*) >= 60
