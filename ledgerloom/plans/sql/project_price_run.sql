-- uses: project_price_dump, stored_floors
SELECT issuer, taxon,
  coalesce(floor_price, 0) / 1e6 AS current_value,
  coalesce(floor_xrp, 0) AS base_value,
  current_value - base_value AS difference,
  sign(difference)::INT AS direction,
  CASE WHEN base_value = 0 THEN 0 ELSE difference / (base_value * 100) END AS pct_change_ref
FROM (SELECT DISTINCT issuer, taxon FROM nft_offers WHERE issuer NOTNULL AND taxon NOTNULL)
LEFT JOIN project_price_dump USING (issuer, taxon)
LEFT JOIN stored_floors ON object_key = issuer || '/' || taxon || '/2024-01-30-01.json'
