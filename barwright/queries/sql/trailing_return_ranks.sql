WITH bars AS ${shared/usable_bars},
horizons AS (
  SELECT ticker, coalesce(asset_class, 'unknown') AS asset_class, date, adj_close, unnest([1, 3, 12]) AS months
  FROM bars JOIN securities USING (ticker) WHERE date = (SELECT max(date) FROM bars)
)
SELECT h.ticker, months, asset_class, base.date AS base_date, h.adj_close / base.adj_close - 1 AS trailing_return,
       rank() OVER (PARTITION BY asset_class, months ORDER BY trailing_return DESC) AS class_rank
FROM horizons h ASOF JOIN bars base ON base.ticker = h.ticker AND base.date <= (h.date - to_months(months))::DATE
