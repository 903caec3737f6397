-- uses: stored_floors
SELECT issuer, taxon, x, coalesce(floor_xrp, 0) AS y
FROM (
  SELECT issuer, taxon, unnest(generate_series(1706572800, 1706655600, 3600)) AS x
  FROM (SELECT DISTINCT issuer, taxon FROM nft_offers WHERE issuer NOTNULL AND taxon NOTNULL)
)
LEFT JOIN stored_floors ON object_key
  = issuer || '/' || taxon || strftime(make_timestamp(x * 1000000), '/%Y-%m-%d-%H.json')
