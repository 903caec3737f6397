-- uses: transfers
SELECT accept_hash || ':' || action AS activity_id, nft_token_id, owner_address, action,
  moved_at AS activity_time, tx_hash AS create_offer_tx_hash, accept_hash AS accept_offer_tx_hash
FROM (
  SELECT *, 'Acquired' AS action, buyer AS owner_address FROM transfers
  UNION ALL
  SELECT *, 'Sold', seller FROM transfers
)
