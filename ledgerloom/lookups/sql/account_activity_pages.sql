-- uses: owner_activity_catchup
SELECT account,
  row_number() OVER (PARTITION BY account ORDER BY activity_time DESC, nft_token_id, action) AS seq,
  ceil(seq / 10)::BIGINT AS page, nft_token_id, action, activity_time
FROM (
  SELECT DISTINCT owner_address AS account, nft_token_id, action, activity_time
  FROM owner_activity_catchup
)
