WITH levels AS ${shared/monthly_levels},
rates AS (SELECT * FROM levels WHERE series_code = 'POLICY_RATE'),
prices AS (SELECT * FROM levels WHERE series_code = 'PRICE_INDEX')
SELECT coalesce(asset_class, 'unknown') AS asset_class,
       CASE sign(rate.level - old_rate.level) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' ELSE 'flat' END AS rate_regime,
       CASE WHEN price.level > 1.03 * old_price.level THEN 'high' ELSE 'low' END AS inflation_regime,
       count(*) AS n_returns, avg(r) AS mean_return, stddev_samp(r) AS return_stddev,
       avg((r > 0)::INT) AS positive_share
FROM ${shared/monthly_returns} m
LEFT JOIN securities USING (ticker)
JOIN rates rate ON rate.month = m.month
JOIN rates old_rate ON old_rate.month = m.month - INTERVAL 3 MONTH
JOIN prices price ON price.month = m.month
JOIN prices old_price ON old_price.month = m.month - INTERVAL 12 MONTH
GROUP BY ALL
