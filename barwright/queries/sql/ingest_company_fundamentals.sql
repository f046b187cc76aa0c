SELECT ticker, period_end,
       last(amount ORDER BY filed_on, fact_id) FILTER (concept = 'revenue') AS revenue,
       last(amount ORDER BY filed_on, fact_id) FILTER (concept = 'net_income') AS net_income,
       last(amount ORDER BY filed_on, fact_id) FILTER (concept = 'equity') AS equity,
       last(amount ORDER BY filed_on, fact_id) FILTER (concept = 'shares') AS shares,
       last(amount ORDER BY filed_on, fact_id) FILTER (concept = 'assets') AS assets,
       max(filed_on) AS last_filed_on, count(DISTINCT fact_id) - count(DISTINCT concept) AS superseded
FROM company_facts
WHERE isfinite(amount) AND concept IN ('revenue', 'net_income', 'equity', 'shares', 'assets') GROUP BY ALL
