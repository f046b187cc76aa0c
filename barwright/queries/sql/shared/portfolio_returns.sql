-- Each portfolio's time-weighted return per market day.
SELECT portfolio_id, date, sum(position * price) / sum(position * old_price) - 1 AS r
FROM ${shared/overnight_holdings} GROUP BY ALL
