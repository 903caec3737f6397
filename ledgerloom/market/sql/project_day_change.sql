-- uses: project_floor_graph
SELECT issuer, taxon, arg_max(y, x) AS current_value, arg_min(y, x) AS base_value,
  current_value - base_value AS difference,
  sign(difference)::INT AS direction,
  CASE WHEN base_value = 0 THEN 0 ELSE difference / (base_value * 100) END AS pct_change_ref,
  100 * difference / nullif(base_value, 0) AS pct_change
FROM project_floor_graph
GROUP BY issuer, taxon
