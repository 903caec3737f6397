-- uses: current_offers
SELECT tx_hash, offer_index, nft_token_id, xrp_amount, accept_offer_hash, cancel_offer_hash,
  CASE
    WHEN change_id IS NULL THEN 'kept'
    WHEN tx_hash IN (SELECT tx_hash FROM nft_offers) THEN 'updated'
    ELSE 'inserted'
  END AS outcome
FROM current_offers
