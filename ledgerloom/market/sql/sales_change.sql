-- uses: sales
SELECT period, current_value, base_value,
  current_value - base_value AS difference,
  sign(difference)::INT AS direction,
  CASE WHEN base_value = 0 THEN 0.01 ELSE difference / (base_value * 100) END AS pct_change_ref,
  100 * difference / nullif(base_value, 0) AS pct_change
FROM (
  SELECT period,
    (SELECT count(*) FROM sales WHERE sold_at <= 1706659200)::DOUBLE AS current_value,
    (SELECT count(*) FROM sales WHERE sold_at <= 1706659200 - back * 3600)::DOUBLE AS base_value
  FROM (VALUES ('day', 24), ('week', NULL), ('month', 167), ('all', 167)) AS periods(period, back)
)
