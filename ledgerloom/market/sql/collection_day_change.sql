-- Percentages are rounded in whole numbers of millionths, so that ties are exact.
-- uses: first_lines
WITH figures AS (
  UNPIVOT (
    SELECT hour_key, x, issuer, pricexrp AS price, floor_price_xrp AS floor, mid_price_xrp AS mid,
      max_buy_offer_xrp AS bid, market_cap AS cap, holder_count::DOUBLE AS holder
    FROM first_lines
  ) ON price, floor, mid, bid, cap, holder INTO NAME figure VALUE amount
), paired AS (
  SELECT f.*,
    CASE WHEN f.x - 86400 IN (SELECT x FROM first_lines) THEN e.amount ELSE f.amount END AS earlier
  FROM figures f
  LEFT JOIN figures e ON e.issuer = f.issuer AND e.figure = f.figure AND e.x = f.x - 86400
), exact AS (
  SELECT *, nullif((earlier::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT, 0) AS base,
    abs((amount::VARCHAR::DECIMAL(30, 6) * 1000000)::HUGEINT - base) * 10000 AS scaled
  FROM paired
), compared AS (
  SELECT hour_key, issuer, figure, amount / 1e6 AS xrp,
    coalesce(sign(amount - earlier), 0)::INT AS direction,
    scaled // abs(base) AS whole,
    (whole + (2 * (scaled % abs(base)) + whole % 2 > abs(base))::INT) / 100 AS percent
  FROM exact
), by_line AS (
  SELECT hour_key, issuer,
    map_from_entries(list((figure, struct_pack(xrp, percent, direction)))) AS f
  FROM compared
  GROUP BY ALL
)
SELECT hour_key, issuer,
  f['price'].xrp AS price_value, f['price'].percent AS price_change,
  f['price'].direction AS price_direction,
  f['floor'].xrp AS floor_value, f['floor'].percent AS floor_change,
  f['floor'].direction AS floor_direction,
  f['mid'].xrp AS mid_value, f['mid'].percent AS mid_change, f['mid'].direction AS mid_direction,
  f['bid'].xrp AS bid_value, f['bid'].percent AS bid_change, f['bid'].direction AS bid_direction,
  f['cap'].direction AS cap_direction, f['holder'].direction AS holder_direction
FROM by_line
