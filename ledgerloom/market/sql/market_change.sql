-- uses: market_series
SELECT measure, period, current_value, base_value,
  current_value - base_value AS difference,
  sign(difference)::INT AS direction,
  CASE WHEN base_value = 0 THEN 0.01 ELSE difference / (base_value * 100) END AS pct_change_ref,
  100 * difference / nullif(base_value, 0) AS pct_change
FROM (
  UNPIVOT (
    SELECT measure, arg_max(y, x) AS current_value,
      coalesce(max(y) FILTER (x = 1706655600 - 24 * 3600), 0) AS "day",
      coalesce(max(y) FILTER (x = 1706655600 - 168 * 3600), 0) AS "week",
      arg_min(y, x) AS "month",
      arg_min(y, x) AS "all"
    FROM market_series
    GROUP BY measure
  ) ON "day", "week", "month", "all" INTO NAME period VALUE base_value
)
