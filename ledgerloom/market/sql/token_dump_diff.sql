-- uses: list_entries
WITH steps AS (
  SELECT *, lag(hour_key) OVER (PARTITION BY issuer ORDER BY hour_key) AS previous_hour_key
  FROM (SELECT DISTINCT issuer, hour_key FROM token_dumps WHERE nfts IS NOT NULL)
  QUALIFY previous_hour_key IS NOT NULL
), owners AS (
  SELECT issuer, hour_key, entry.nft_token_id, min(entry.token_owner) AS token_owner
  FROM list_entries
  GROUP BY ALL
), newer AS (
  SELECT s.*, nft_token_id, token_owner FROM steps s JOIN owners USING (issuer, hour_key)
), older AS (
  SELECT s.*, nft_token_id, token_owner
  FROM steps s JOIN owners o ON o.issuer = s.issuer AND o.hour_key = s.previous_hour_key
)
SELECT issuer, hour_key, previous_hour_key, nft_token_id,
  CASE
    WHEN older.issuer IS NULL THEN 'appeared'
    WHEN newer.issuer IS NULL THEN 'vanished'
    WHEN lower(older.token_owner) <> lower(newer.token_owner) THEN 'moved'
  END AS kind,
  older.token_owner AS old_owner,
  newer.token_owner AS new_owner
FROM newer FULL JOIN older USING (issuer, hour_key, previous_hour_key, nft_token_id)
WHERE kind IS NOT NULL
