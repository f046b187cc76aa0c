WITH held AS (
  SELECT portfolio_id, coalesce(asset_class, 'unknown') AS asset_class, sum(market_value) AS worth
  FROM ${shared/current_holdings} SEMI JOIN portfolios USING (portfolio_id) LEFT JOIN securities USING (ticker)
  GROUP BY ALL
),
wanted AS (
  SELECT portfolio_id, asset_class, sum(weight) AS target
  FROM (SELECT portfolio_id, unnest(targets, recursive := true) FROM portfolios)
  WHERE asset_class IS NOT NULL AND isfinite(weight) GROUP BY ALL
)
SELECT portfolio_id, asset_class, coalesce(worth, 0) AS market_value,
       market_value / sum(worth) OVER (PARTITION BY portfolio_id) AS weight, coalesce(target, 0) AS target_weight
FROM held FULL JOIN wanted USING (portfolio_id, asset_class)
