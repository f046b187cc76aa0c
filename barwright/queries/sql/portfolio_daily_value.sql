SELECT portfolio_id, date, count(*) FILTER (position <> 0) AS holdings,
       count(*) FILTER (position <> 0 AND price IS NULL) AS unpriced,
       coalesce(sum(position * price), 0) AS market_value
FROM ${shared/daily_positions} GROUP BY ALL
