WITH batch AS (
  SELECT * FROM ${shared/complete_rows}
  WHERE volume = floor(volume) AND volume >= -pow(2, 63) AND volume < pow(2, 63)
),
sizes AS (
  SELECT (SELECT count(*) FROM batch) AS offered,
         (SELECT count(*) FROM batch ANTI JOIN raw_market_prices USING (date, ticker)) AS unseen,
         (SELECT count(*) FROM raw_market_prices) AS held
)
SELECT 1 AS load_no, true AS created, offered AS rows_offered, offered AS rows_inserted, offered AS rows_after
FROM sizes
UNION ALL SELECT 2, false, offered, unseen, held + unseen FROM sizes
UNION ALL SELECT 3, false, offered, 0, held + unseen FROM sizes
