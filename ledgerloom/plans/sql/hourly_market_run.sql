-- uses: collection_snapshot_dump, first_lines
SELECT issuer, s.supply, s.market_cap / 1e6 AS market_cap,
  row_number() OVER (ORDER BY s.market_cap DESC, issuer) AS cap_rank,
  coalesce(sign(s.market_cap - e.market_cap), 0)::INT AS cap_direction
FROM collection_snapshot_dump s
LEFT JOIN (FROM first_lines WHERE hour_key = '2024-01-30-00') e USING (issuer)
WHERE s.project_name IS NOT NULL
