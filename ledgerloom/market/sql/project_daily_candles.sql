-- uses: trades
SELECT issuer, taxon, sold_at // 86400 * 86400 AS day_start,
  first(price ORDER BY sold_at, accept_hash DESC)::DOUBLE AS open_price,
  max(price)::DOUBLE AS high_price,
  min(price)::DOUBLE AS low_price,
  last(price ORDER BY sold_at, accept_hash DESC)::DOUBLE AS close_price,
  count(*) AS sales,
  sum(price) AS volume
FROM trades
WHERE price > 0
GROUP BY ALL
