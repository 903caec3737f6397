-- uses: list_entries
WITH held AS (
  SELECT issuer, entry.nft_token_id, entry.token_owner
  FROM list_entries
  WHERE hour_key = '2024-01-31-00'
)
SELECT issuer,
  row_number() OVER (PARTITION BY issuer ORDER BY tokens DESC, token_owner)::INT AS holder_rank,
  token_owner, tokens, tokens / supply AS supply_share
FROM (SELECT issuer, token_owner, count(DISTINCT nft_token_id) AS tokens FROM held GROUP BY ALL)
JOIN (SELECT issuer, count(DISTINCT nft_token_id) AS supply FROM held GROUP BY ALL) USING (issuer)
WHERE token_owner IS NOT NULL
QUALIFY holder_rank <= 10
