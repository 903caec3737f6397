SELECT line_id, hour_key, epoch(strptime(hour_key, '%Y-%m-%d-%H'))::BIGINT AS hour_start,
  nullif(issuer, '') AS issuer,
  regexp_replace(
    nullif(project_name, ''), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g'
  ) AS project_name,
  twitter, market_cap, supply,
  hour_key = (SELECT max(hour_key) FROM collection_snapshots) AS is_latest
FROM collection_snapshots
WHERE twitter <> ''
