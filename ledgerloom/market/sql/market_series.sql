-- The market's totals in each archived hour of the last 720.
-- uses: first_lines
UNPIVOT (
  SELECT epoch(strptime(s.hour_key, '%Y-%m-%d-%H'))::BIGINT AS x,
    coalesce(sum(s.circulation * p.pricexrp) FILTER (s.twitter IS NOT NULL), 0) / 1e6 AS market_cap,
    coalesce(sum(s.holder_count) FILTER (s.twitter IS NOT NULL), 0)::DOUBLE AS holder_count,
    coalesce(sum(s.supply) FILTER (s.twitter IS NOT NULL), 0)::DOUBLE AS supply
  FROM collection_snapshots s
  LEFT JOIN (FROM first_lines WHERE hour_key = '2024-01-30-23') p USING (issuer)
  WHERE s.hour_key BETWEEN '2024-01-01-00' AND '2024-01-30-23'
  GROUP BY s.hour_key
) ON market_cap, holder_count, supply INTO NAME measure VALUE y
