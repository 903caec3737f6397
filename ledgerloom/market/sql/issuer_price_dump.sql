-- uses: tracked_offers
SELECT '2024-01-31-00' AS hour_key, issuer,
  coalesce(ask, 0)::DOUBLE AS floor_price,
  coalesce(bid, 0)::DOUBLE AS max_buy_offer,
  coalesce((ask + bid) / 2, 0)::DOUBLE AS mid_price
FROM (
  SELECT issuer,
    min(drops) FILTER (is_sell_offer AND drops <> 0) AS ask,
    max(drops) FILTER (NOT is_sell_offer) AS bid
  FROM tracked_offers
  WHERE is_open
  GROUP BY issuer
)
