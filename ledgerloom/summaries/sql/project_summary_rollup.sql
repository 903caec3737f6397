-- uses: token_price_backfill, token_volume_backfill, tracked
SELECT issuer, taxon, min(floor_price) AS floor_price, max(max_buy_offer) AS max_buy_offer,
  count(floor_price) AS tokens_on_sale, coalesce(sum(volume), 0)::BIGINT AS volume
FROM (FROM token_price_backfill UNION ALL BY NAME FROM token_volume_backfill)
SEMI JOIN tracked USING (issuer)
ANTI JOIN nft_burns USING (nft_token_id)
GROUP BY issuer, taxon
