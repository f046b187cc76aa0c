WITH tests(test_name, failures) AS (
  SELECT 'price_ticker', count(*) FROM raw_market_prices ANTI JOIN securities USING (ticker)
  UNION ALL SELECT 'trade_ticker', count(*) FROM portfolio_trades ANTI JOIN securities USING (ticker)
  UNION ALL SELECT 'action_ticker', count(*) FROM corporate_actions ANTI JOIN securities USING (ticker)
  UNION ALL SELECT 'fact_ticker', count(*) FROM company_facts ANTI JOIN securities USING (ticker)
  UNION ALL SELECT 'trade_portfolio', count(*) FROM portfolio_trades ANTI JOIN portfolios USING (portfolio_id)
  UNION ALL SELECT 'active_priced', count(*) FROM securities ANTI JOIN raw_market_prices USING (ticker) WHERE active
  UNION ALL SELECT 'trade_unique', count(*) FROM (SELECT 1 FROM portfolio_trades GROUP BY trade_id HAVING count(*) > 1)
  UNION ALL SELECT 'asset_class_accepted', count(*) FROM securities
    WHERE (asset_class IN ('stock', 'equity_fund', 'bond_fund', 'commodity_fund', 'money_market')) IS NOT TRUE
)
SELECT *, failures = 0 AS passed FROM tests
