-- uses: first_lines
WITH expected AS (
  SELECT issuer, unnest(generate_series(first_x, (SELECT max(x) FROM first_lines), 3600)) AS x
  FROM (SELECT issuer, min(x) AS first_x FROM first_lines GROUP BY issuer)
), missing AS (
  SELECT issuer, strftime(make_timestamp(x * 1000000), '%Y-%m-%d-%H') AS hour_key,
    x NOT IN (SELECT x FROM first_lines) AS is_outage,
    x // 3600 - row_number() OVER (PARTITION BY issuer ORDER BY x) AS run
  FROM expected ANTI JOIN first_lines USING (issuer, x)
)
SELECT issuer, min(hour_key) AS first_missing, max(hour_key) AS last_missing,
  count(*) AS missing_hours, count(*) FILTER (is_outage) AS outage_hours
FROM missing
GROUP BY issuer, run
