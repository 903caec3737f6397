-- uses: typed_offers
SELECT ['project', 'issuer', NULL, 'market'][grouping(issuer, taxon) + 1] AS grain, issuer, taxon,
  coalesce(sum(drops), 0) AS volume,
  count(DISTINCT accept_offer_hash) AS accepts,
  count(DISTINCT nft_token_id) AS tokens
FROM typed_offers ANTI JOIN nft_burns USING (nft_token_id)
WHERE accept_offer_hash IS NOT NULL
GROUP BY ROLLUP (issuer, taxon)
