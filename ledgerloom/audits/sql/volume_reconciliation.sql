-- uses: token_volume_stream, current_offers
SELECT nft_token_id, coalesce(volume, 0) AS live_volume, coalesce(rebuilt, 0) AS rebuilt_volume,
  live_volume - rebuilt_volume AS drift
FROM token_volume_stream
FULL JOIN (
  SELECT nft_token_id, round(sum(drops))::BIGINT AS rebuilt
  FROM current_offers WHERE accept_offer_hash NOTNULL GROUP BY nft_token_id
) USING (nft_token_id)
WHERE drift <> 0
