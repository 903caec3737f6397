-- uses: first_lines
WITH series AS (
  UNPIVOT (
    SELECT issuer, max(x) OVER () - x AS age, market_cap,
      holder_count::DOUBLE AS holder_count, supply::DOUBLE AS supply
    FROM first_lines
  ) ON market_cap, holder_count, supply INTO NAME measure VALUE y
)
SELECT issuer, measure, period, current_value, base_value,
  current_value - base_value AS difference,
  sign(difference)::INT AS direction,
  CASE WHEN base_value = 0 THEN 0.01 ELSE difference / (base_value * 100) END AS pct_change_ref,
  100 * difference / nullif(base_value, 0) AS pct_change
FROM (
  UNPIVOT (
    SELECT issuer, measure, arg_min(y, age) AS current_value,
      coalesce(max(y) FILTER (age = 24 * 3600), 0) AS "day",
      coalesce(max(y) FILTER (age = 168 * 3600), 0) AS "week",
      arg_max(y, age) AS "all"
    FROM series
    GROUP BY issuer, measure
  ) ON "day", "week", "all" INTO NAME period VALUE base_value
)
