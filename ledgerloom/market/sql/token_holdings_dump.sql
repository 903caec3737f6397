-- uses: issuer_tokens
SELECT issuer,
  count(hour_key) AS supply,
  count(*) FILTER (lower(token_owner) <> lower(issuer)) AS circulation,
  count(DISTINCT token_owner) AS holders,
  supply - circulation AS tokens_held
FROM tracked
LEFT JOIN (FROM issuer_tokens WHERE hour_key = '2024-01-31-00') USING (issuer)
GROUP BY issuer
