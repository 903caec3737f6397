-- uses: token_price_backfill, current_offers
WITH fresh AS (
  SELECT nft_token_id, min(issuer) AS issuer, min(taxon) AS taxon,
    min(drops) FILTER (is_sell_offer AND drops <> 0)::DOUBLE AS floor_price,
    max(drops) FILTER (NOT is_sell_offer)::DOUBLE AS max_buy_offer
  FROM current_offers
  WHERE is_open
  GROUP BY nft_token_id
)
SELECT nft_token_id, s.issuer, s.taxon, f.floor_price, f.max_buy_offer, 'updated' AS outcome
FROM token_price_backfill s JOIN fresh f USING (nft_token_id)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN token_price_backfill USING (nft_token_id)
UNION ALL
SELECT *, 'kept' FROM token_price_backfill ANTI JOIN fresh USING (nft_token_id)
