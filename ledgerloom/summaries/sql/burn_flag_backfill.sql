-- uses: token_price_backfill, token_volume_backfill
SELECT summary, nft_token_id, burn_hash AS burn_offer_hash
FROM (
  SELECT 'price' AS summary, nft_token_id FROM token_price_backfill
  UNION ALL
  SELECT 'volume', nft_token_id FROM token_volume_backfill
)
LEFT JOIN (
  SELECT * FROM nft_burns
  QUALIFY row_number() OVER (
    PARTITION BY nft_token_id ORDER BY ledger_date DESC, burn_hash DESC
  ) = 1
) USING (nft_token_id)
