-- uses: transfers
SELECT nft_token_id, buyer AS owner_address, moved_at AS acquired_at,
  accept_hash AS accept_offer_tx_hash
FROM transfers
QUALIFY row_number() OVER (PARTITION BY nft_token_id ORDER BY moved_at DESC, accept_hash) = 1
