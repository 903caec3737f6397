-- uses: sales
SELECT issuer, sold_at // 3600 * 3600 AS hour_start, count(*) AS sale_count,
  sum(count(*)) OVER (PARTITION BY issuer ORDER BY hour_start)::BIGINT AS running_total
FROM sales
JOIN (SELECT offer_index, min(issuer) AS issuer FROM nft_offers GROUP BY ALL) USING (offer_index)
GROUP BY issuer, hour_start
