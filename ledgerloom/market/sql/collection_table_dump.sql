-- uses: collection_rank, collection_day_change, collection_social
SELECT issuer, collection_id, cap_rank, price_value AS price_xrp, price_change, price_direction,
  r.market_cap, cap_direction, volume / 1e6 AS volume, holder_count, holder_direction,
  social_activity
FROM collection_rank r
JOIN collection_day_change USING (hour_key, issuer)
JOIN first_lines USING (hour_key, issuer)
JOIN collection_social USING (issuer)
WHERE hour_key = '2024-01-30-23'
