WITH levels AS MATERIALIZED (
  SELECT *, regexp_replace(series_code, '_R[0-9]+$', '') AS indicator, indicator != series_code AS regional
  FROM ${shared/monthly_levels}
)
SELECT l.series_code, l.month, l.indicator, l.level,
       l.level - m.level AS month_change, l.level - y.level AS year_change,
       CASE WHEN l.regional THEN l.level - n.level END AS national_gap,
       CASE WHEN l.regional
            THEN rank() OVER (PARTITION BY l.indicator, l.month, l.regional ORDER BY l.level DESC) END AS region_rank
FROM levels l
LEFT JOIN levels m ON m.series_code = l.series_code AND m.month = l.month - INTERVAL 1 MONTH
LEFT JOIN levels y ON y.series_code = l.series_code AND y.month = l.month - INTERVAL 12 MONTH
LEFT JOIN levels n ON n.series_code = l.indicator AND n.month = l.month
