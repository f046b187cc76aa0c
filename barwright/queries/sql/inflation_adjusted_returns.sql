WITH levels AS (SELECT * FROM ${shared/monthly_levels} WHERE series_code = 'PRICE_INDEX' AND level > 0)
SELECT ticker, m.month, r AS nominal_return, now.level / prior.level - 1 AS inflation,
       (1 + r) / (1 + inflation) - 1 AS real_return
FROM ${shared/monthly_returns} m
LEFT JOIN levels now ON now.month = m.month
LEFT JOIN levels prior ON prior.month = m.month - INTERVAL 1 MONTH
