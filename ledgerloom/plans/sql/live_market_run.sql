-- uses: current_offers, token_price_backfill, price_summary_stream, token_volume_stream, tracked
WITH owned AS (
  SELECT nft_token_id, issuer FROM token_price_backfill
  UNION ALL
  SELECT nft_token_id, issuer
  FROM price_summary_stream ANTI JOIN token_price_backfill USING (nft_token_id)
), best AS (
  SELECT issuer, min(drops) FILTER (is_sell_offer AND drops <> 0) AS ask,
    max(drops) FILTER (NOT is_sell_offer) AS bid
  FROM owned ANTI JOIN nft_burns USING (nft_token_id)
  LEFT JOIN (SELECT nft_token_id, is_sell_offer, drops FROM current_offers WHERE is_live)
    USING (nft_token_id)
  GROUP BY issuer
), volumes AS (
  SELECT issuer, sum(volume) AS traded
  FROM token_volume_stream ANTI JOIN nft_burns USING (nft_token_id) GROUP BY issuer
)
SELECT issuer, coalesce(ask, 0)::DOUBLE AS floor_price, coalesce(bid, 0)::DOUBLE AS max_buy_offer,
  coalesce((ask + bid) / 2, 0)::DOUBLE AS mid_price, coalesce(traded, 0)::BIGINT AS volume
FROM best SEMI JOIN tracked USING (issuer) LEFT JOIN volumes USING (issuer)
