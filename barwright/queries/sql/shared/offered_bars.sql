-- The source bars of every security from its start date on, with the lowest rule each breaks.
SELECT bar.*, plan.start_date,
       EXISTS (FROM raw_market_prices s WHERE s.date = bar.date AND s.ticker = bar.ticker) AS is_stored,
       CASE WHEN volume <> floor(volume) OR volume >= pow(2, 63) OR volume < -pow(2, 63) THEN 0
            WHEN high < low THEN 7 WHEN high < open THEN 8 WHEN high < close THEN 9
            WHEN open < low THEN 10 WHEN close < low THEN 11 WHEN volume < 0 THEN 13
            WHEN open <= 0 THEN 14 WHEN low <= 0 THEN 15 WHEN adj_close <= 0 THEN 16 END AS failed_rule
FROM ${shared/source_bars} bar
JOIN ${plan_start_dates} plan ON plan.ticker = bar.ticker AND bar.date >= plan.start_date
