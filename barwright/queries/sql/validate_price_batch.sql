WITH offences AS (
  SELECT rule_no FROM ${rule_violation_rows}
  UNION ALL SELECT 6 FROM price_feed GROUP BY date, ticker HAVING count(*) > 1
  UNION ALL SELECT 12 FROM securities ANTI JOIN price_feed USING (ticker)
)
SELECT n::INT AS rule_no, count(offences.rule_no) AS violations,
       n IS NOT DISTINCT FROM (SELECT min(rule_no) FROM offences) AS rejects
FROM range(1, 17) rules(n) LEFT JOIN offences ON offences.rule_no = n GROUP BY n
