-- uses: current_offers, token_volume_stream, accepted_indexes
SELECT nft_token_id, floor_price, coalesce(volume, 0) AS volume, coalesce(sold, 0) AS sale_count,
  nft_token_id IN (SELECT nft_token_id FROM nft_burns) AS is_burned
FROM (
  SELECT nft_token_id,
    min(drops) FILTER (is_live AND is_sell_offer AND drops <> 0)::DOUBLE AS floor_price
  FROM current_offers
  GROUP BY nft_token_id
)
LEFT JOIN token_volume_stream USING (nft_token_id)
LEFT JOIN (
  SELECT nft_token_id, count(*) AS sold
  FROM accepted_indexes
  JOIN (SELECT DISTINCT nft_token_id, offer_index FROM current_offers) USING (offer_index)
  GROUP BY nft_token_id
) USING (nft_token_id)
