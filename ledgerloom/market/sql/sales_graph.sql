-- uses: sales
WITH points AS (
  SELECT x, (SELECT count(*) FROM sales WHERE sold_at <= x) AS y
  FROM generate_series(1706659200 - 167 * 3600, 1706659200, 3600) AS hours(x)
)
SELECT 'week' AS span, x, y FROM points
UNION ALL
SELECT 'day', x, y FROM points WHERE x > 1706659200 - 24 * 3600
