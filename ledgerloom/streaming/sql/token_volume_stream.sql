-- uses: typed_offers, typed_changes
SELECT nft_token_id, min(issuer) AS issuer, min(taxon) AS taxon,
  round(sum(coalesce(drops, 0)))::BIGINT AS volume, count(change_id) AS additions
FROM (
  SELECT * FROM typed_offers WHERE accept_offer_hash IS NOT NULL
  UNION ALL BY NAME
  SELECT * FROM typed_changes
  WHERE op = 'UPDATE' AND old_accept_offer_hash IS NULL AND accept_offer_hash IS NOT NULL
)
GROUP BY nft_token_id
