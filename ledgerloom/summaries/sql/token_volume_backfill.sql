-- uses: typed_offers
SELECT nft_token_id, min(issuer) AS issuer, min(taxon) AS taxon, round(sum(drops))::BIGINT AS volume
FROM typed_offers
WHERE accept_offer_hash IS NOT NULL
GROUP BY nft_token_id
