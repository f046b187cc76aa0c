SELECT feed_id, download_id, date, ticker FROM price_feed ANTI JOIN raw_market_prices USING (date, ticker)
