-- uses: current_offers
SELECT nft_token_id, issuer, taxon, floor_price, max_buy_offer
FROM (
  SELECT * FROM offer_changes
  QUALIFY row_number() OVER (PARTITION BY nft_token_id ORDER BY change_id) = 1
)
LEFT JOIN (
  SELECT nft_token_id,
    min(drops) FILTER (is_sell_offer AND drops <> 0)::DOUBLE AS floor_price,
    max(drops) FILTER (NOT is_sell_offer)::DOUBLE AS max_buy_offer
  FROM current_offers
  WHERE is_live
  GROUP BY nft_token_id
) USING (nft_token_id)
