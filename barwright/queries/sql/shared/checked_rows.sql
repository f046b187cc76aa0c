-- Rounded feed rows, and whether each may be stored.
SELECT *,
       low > 0 AND adj_close > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high
         AND volume >= 0 AND volume = floor(volume) AND volume < pow(2, 63) AS valid
FROM ${shared/rounded_rows}
