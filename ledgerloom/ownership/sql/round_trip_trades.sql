-- uses: transfers
SELECT back.accept_hash, back.nft_token_id, back.buyer AS account, away.accept_hash AS sold_hash,
  back.seq - away.seq + 1 AS hops, back.moved_at - away.moved_at AS seconds_away
FROM transfers back
ASOF JOIN transfers away
  ON away.nft_token_id = back.nft_token_id AND away.seller = back.buyer AND back.seq > away.seq
