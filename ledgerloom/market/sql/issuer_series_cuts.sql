-- uses: first_lines
WITH points AS (
  SELECT issuer, x, market_cap / 1e6 AS y,
    row_number() OVER (PARTITION BY issuer ORDER BY x DESC) AS place,
    max(x) OVER (PARTITION BY issuer) - x AS age
  FROM first_lines
)
SELECT issuer, 'day' AS span, x, y FROM points WHERE place <= 24
UNION ALL
SELECT issuer, 'week', x, y FROM points WHERE place <= 168
UNION ALL
SELECT issuer, 'month', x, y FROM points WHERE age < 672 * 3600
