-- uses: typed_offers
SELECT nft_token_id, min(issuer) AS issuer, min(taxon) AS taxon,
  min(drops) FILTER (is_sell_offer AND drops <> 0)::DOUBLE AS floor_price,
  max(drops) FILTER (NOT is_sell_offer)::DOUBLE AS max_buy_offer
FROM typed_offers
WHERE is_open
GROUP BY nft_token_id
