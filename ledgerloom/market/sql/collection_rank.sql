-- uses: first_lines, tracked
SELECT hour_key, issuer, collection_id,
  row_number() OVER (PARTITION BY x ORDER BY l.market_cap DESC, issuer) AS cap_rank,
  l.market_cap / 1e6 AS market_cap
FROM first_lines l
SEMI JOIN tracked USING (issuer)
JOIN (
  SELECT *, row_number() OVER (PARTITION BY x ORDER BY issuer) AS collection_id
  FROM (SELECT x, issuer FROM first_lines UNION SELECT x + 86400, issuer FROM first_lines)
) USING (x, issuer)
WHERE project_name IS NOT NULL
