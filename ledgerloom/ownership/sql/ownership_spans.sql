-- uses: transfers
SELECT nft_token_id, seq, accept_hash, buyer AS owner_address, moved_at AS acquired_at,
  lead(moved_at) OVER chain AS released_at,
  lead(moved_at) OVER chain - moved_at AS held_seconds,
  coalesce(seller <> lag(buyer) OVER chain, false) AS chain_broken
FROM transfers
WINDOW chain AS (PARTITION BY nft_token_id ORDER BY seq)
