-- uses: social_graphs
SELECT measure, period, latest.y::DOUBLE AS current_value, base.y::DOUBLE AS base_value,
  current_value - base_value AS difference,
  sign(difference)::INT AS direction,
  CASE WHEN base_value = 0 THEN 0.01 ELSE difference / (base_value * 100) END AS pct_change_ref,
  100 * difference / nullif(base_value, 0) AS pct_change
FROM (VALUES ('day', 24), ('week', 168), ('month', 168), ('all', 168)) AS periods(period, back)
JOIN social_graphs base ON base.x = 1706655600 - back * 3600
JOIN social_graphs latest USING (measure)
WHERE latest.x = 1706655600
