WITH compared AS (
  SELECT ticker, s.volume IS NOT NULL AS in_store, f.volume IS NOT NULL AS in_feed,
         s.open = f.open AND s.high = f.high AND s.low = f.low AND s.close = f.close
           AND s.volume::DOUBLE = f.volume AS same_trading,
         s.adj_close = f.adj_close AS same_adjustment
  FROM (SELECT * FROM raw_market_prices WHERE date BETWEEN DATE '2020-01-01' AND DATE '2023-01-02') s
  FULL JOIN ${shared/source_bars} f USING (date, ticker)
)
SELECT ticker, count(*) FILTER (same_trading AND same_adjustment) AS matching,
       count(*) FILTER (same_trading AND NOT same_adjustment) AS restated,
       count(*) FILTER (NOT same_trading) AS revised,
       count(*) FILTER (NOT in_feed) AS store_only, count(*) FILTER (NOT in_store) AS feed_only
FROM compared GROUP BY ALL
