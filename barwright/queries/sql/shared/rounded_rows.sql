-- Complete feed rows with their prices at six decimals.
SELECT feed_id, download_id, date, ticker,
       round_even(COLUMNS(['open', 'high', 'low', 'close', 'adj_close']) * 1e6, 0) / 1e6, volume
FROM ${shared/complete_rows}
