-- uses: market_series
WITH points AS (
  SELECT *, row_number() OVER (PARTITION BY measure ORDER BY x DESC) AS place,
    max(x) OVER () - x AS age
  FROM market_series
)
SELECT measure, 'week' AS span, x, y FROM points WHERE place <= 168
UNION ALL
SELECT measure, 'day', x, y FROM points WHERE place <= 24 AND measure <> 'supply'
UNION ALL
SELECT measure, 'month', x, y FROM points WHERE age < 672 * 3600 AND measure = 'market_cap'
UNION ALL
SELECT measure, 'all', x, y FROM points WHERE measure = 'market_cap'
