-- uses: sales
SELECT nft_token_id, min(issuer) AS issuer, min(taxon) AS taxon, count(*) AS sale_count
FROM sales
JOIN (
  SELECT * FROM nft_offers
  QUALIFY row_number() OVER (PARTITION BY offer_index ORDER BY nft_token_id, issuer, taxon) = 1
) USING (offer_index)
GROUP BY nft_token_id
