WITH bars AS ${shared/rounded_rows}
SELECT * EXCLUDE (download_id) REPLACE (TRY_CAST(volume AS BIGINT) AS volume) FROM bars
WHERE download_id NOT IN (
  SELECT download_id FROM bars WHERE volume <> floor(volume) OR volume >= pow(2, 63) OR volume < -pow(2, 63)
)
