-- Feed rows without null or NaN in the eight bar columns, as landed.
SELECT * FROM price_feed
WHERE date IS NOT NULL AND ticker IS NOT NULL
  AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close) OR isnan(volume))
