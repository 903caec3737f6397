-- uses: accepted_indexes
SELECT * FROM accepted_indexes SEMI JOIN nft_offers USING (offer_index)
