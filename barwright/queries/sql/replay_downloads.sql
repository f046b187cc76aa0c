WITH bars AS MATERIALIZED ${shared/checked_rows},
faulty AS (
  SELECT download_id FROM bars WHERE NOT valid
  UNION SELECT download_id FROM bars GROUP BY download_id, date, ticker HAVING count(*) > 1
  UNION SELECT download_id FROM ${shared/requested_tickers} ANTI JOIN bars USING (download_id, ticker)
),
accepted AS (SELECT download_id FROM downloads EXCEPT FROM faulty),
first_writes AS (
  SELECT min(download_id) AS download_id FROM bars JOIN accepted USING (download_id) GROUP BY date, ticker
)
SELECT download_id, download_id IN (FROM accepted) AS accepted,
       (SELECT count(*) FROM bars WHERE bars.download_id = d.download_id) AS rows_offered,
       (SELECT count(*) FROM first_writes w WHERE w.download_id = d.download_id) AS rows_inserted
FROM downloads d
