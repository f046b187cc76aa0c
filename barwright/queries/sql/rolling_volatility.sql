SELECT ticker, date,
       CASE WHEN row_number() OVER history >= 21
            THEN stddev_samp(r) OVER (history ROWS 20 PRECEDING) * sqrt(252) END AS vol_21,
       CASE WHEN row_number() OVER history >= 63
            THEN stddev_samp(r) OVER (history ROWS 62 PRECEDING) * sqrt(252) END AS vol_63,
       sqrt(list_reduce(list(r * r) OVER history, lambda v, square: 0.94 * v + 0.06 * square) * 252) AS vol_ewma
FROM ${shared/bar_returns} WINDOW history AS (PARTITION BY ticker ORDER BY date)
