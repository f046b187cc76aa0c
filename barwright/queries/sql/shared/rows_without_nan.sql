-- Feed rows with NaN shown as null.
SELECT feed_id, download_id, date, ticker,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close,
       if(isnan(adj_close), NULL, adj_close) AS adj_close, if(isnan(volume), NULL, volume) AS volume
FROM price_feed
