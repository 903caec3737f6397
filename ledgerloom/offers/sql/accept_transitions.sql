SELECT DISTINCT change_id, tx_hash, nft_token_id, old_accept_offer_hash, accept_offer_hash,
  CASE
    WHEN old_accept_offer_hash IS NULL THEN 'set'
    WHEN accept_offer_hash IS NULL THEN 'removed'
    ELSE 'swapped'
  END AS kind
FROM offer_changes
WHERE op = 'UPDATE' AND old_accept_offer_hash IS DISTINCT FROM accept_offer_hash
