-- The offers of tracked issuers on tokens that were never burned.
-- uses: typed_offers, tracked
SELECT * FROM typed_offers SEMI JOIN tracked USING (issuer) ANTI JOIN nft_burns USING (nft_token_id)
