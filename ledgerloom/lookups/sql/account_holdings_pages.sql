-- uses: current_owner_catchup
SELECT owner_address AS account,
  row_number() OVER (PARTITION BY owner_address ORDER BY acquired_at DESC, nft_token_id) AS seq,
  ceil(seq / 10)::BIGINT AS page, nft_token_id, acquired_at
FROM current_owner_catchup
