-- The first snapshot line of each hour and issuer, with the hour as unix seconds.
SELECT *, epoch(strptime(hour_key, '%Y-%m-%d-%H'))::BIGINT AS x
FROM collection_snapshots
QUALIFY row_number() OVER (PARTITION BY hour_key, issuer ORDER BY line_id) = 1
