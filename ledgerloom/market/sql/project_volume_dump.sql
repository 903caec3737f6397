-- uses: tracked_offers
SELECT '2024-01-31-00' AS hour_key, issuer, taxon, coalesce(sum(traded), 0)::BIGINT AS volume
FROM (
  SELECT issuer, taxon, round(sum(drops)) AS traded
  FROM tracked_offers
  WHERE accept_offer_hash IS NOT NULL
  GROUP BY issuer, taxon, nft_token_id
)
GROUP BY issuer, taxon
