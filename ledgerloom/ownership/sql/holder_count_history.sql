-- uses: transfers
SELECT issuer, x, count(*) AS owned_tokens, count(DISTINCT holder) AS holders
FROM (
  SELECT nft_token_id, x, arg_max(buyer, seq) AS holder
  FROM transfers
  JOIN generate_series(1698883200, 1706659200, 86400) AS midnights(x) ON moved_at <= x
  GROUP BY ALL
)
JOIN (SELECT nft_token_id, min(issuer) AS issuer FROM nft_offers GROUP BY ALL) USING (nft_token_id)
WHERE issuer IS NOT NULL
GROUP BY issuer, x
