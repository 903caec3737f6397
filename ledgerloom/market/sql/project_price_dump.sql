-- uses: tracked_offers
SELECT '2024-01-31-00' AS hour_key, issuer, taxon,
  coalesce(min(drops) FILTER (is_sell_offer AND drops <> 0), 0)::DOUBLE AS floor_price,
  (floor_price + coalesce(max(drops) FILTER (NOT is_sell_offer), 0)) / 2 AS mid_price
FROM tracked_offers
WHERE is_open
GROUP BY issuer, taxon
