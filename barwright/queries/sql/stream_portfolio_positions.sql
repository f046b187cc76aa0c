SELECT portfolio_id, ticker, sum(quantity)::BIGINT AS net_quantity, count(*) AS trades,
       max(trade_date) AS last_trade_date
FROM (SELECT DISTINCT * FROM portfolio_trades) GROUP BY ALL
