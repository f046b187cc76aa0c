WITH complete AS (
  SELECT feed_id, low > 0 AND adj_close > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
                    AND volume >= 0 AND volume = floor(volume) AND volume < pow(2, 63) AS valid
  FROM ${shared/complete_rows}
)
SELECT fetched_at::DATE AS fetch_date, hour(fetched_at)::INT AS fetch_hour, count(*) AS rows_landed,
       count(*) FILTER (valid IS NULL) AS rows_incomplete, count(*) FILTER (NOT valid) AS rows_invalid,
       count(*) FILTER (date < fetched_at::DATE - 30) AS rows_backfilled
FROM price_feed LEFT JOIN complete USING (feed_id) GROUP BY ALL
