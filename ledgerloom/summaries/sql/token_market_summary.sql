-- uses: token_price_backfill, token_volume_backfill, sales
SELECT nft_token_id, floor_price, max_buy_offer,
  coalesce(volume, 0) AS volume,
  coalesce(sale_count, 0) AS sale_count,
  last_sale_at,
  nft_token_id IN (SELECT nft_token_id FROM nft_burns) AS is_burned
FROM (SELECT DISTINCT nft_token_id FROM nft_offers)
LEFT JOIN token_price_backfill USING (nft_token_id)
LEFT JOIN token_volume_backfill USING (nft_token_id)
LEFT JOIN (
  SELECT nft_token_id, count(*) AS sale_count, max(sold_at) AS last_sale_at
  FROM sales JOIN (SELECT DISTINCT nft_token_id, offer_index FROM nft_offers) USING (offer_index)
  GROUP BY nft_token_id
) USING (nft_token_id)
