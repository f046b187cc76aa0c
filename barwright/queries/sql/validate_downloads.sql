WITH offences AS (
  SELECT download_id, rule_no FROM ${rule_violation_rows}
  UNION ALL SELECT download_id, 6 FROM price_feed GROUP BY download_id, date, ticker HAVING count(*) > 1
  UNION ALL SELECT download_id, 12 FROM ${shared/requested_tickers} ANTI JOIN price_feed USING (download_id, ticker)
)
SELECT download_id, (SELECT count(*) FROM price_feed f WHERE f.download_id = d.download_id) AS batch_rows,
       min(rule_no) AS failed_rule, min(rule_no) IS NULL AS passed
FROM downloads d LEFT JOIN offences USING (download_id) GROUP BY download_id
