-- uses: typed_offers
WITH asks AS (
  SELECT issuer, taxon, drops, made_at,
    coalesce(least(a.ledger_date, c.ledger_date, b.burned) + 946684800, 9e18::BIGINT) AS ended_at
  FROM typed_offers
  LEFT JOIN (SELECT DISTINCT * FROM nft_accepts) a ON accept_hash = accept_offer_hash
  LEFT JOIN (SELECT DISTINCT * FROM nft_cancels) c ON cancel_hash = cancel_offer_hash
  LEFT JOIN (
    SELECT nft_token_id, min(ledger_date) AS burned FROM nft_burns GROUP BY ALL
  ) b USING (nft_token_id)
  WHERE is_sell_offer AND issuer IS NOT NULL AND taxon IS NOT NULL AND drops <> 0
    AND accept_offer_hash IS NOT DISTINCT FROM accept_hash
    AND cancel_offer_hash IS NOT DISTINCT FROM cancel_hash
)
SELECT issuer, taxon, x, min(drops)::DOUBLE AS floor_price, count(*) AS standing_offers
FROM asks
JOIN generate_series(1706659200 - 719 * 3600, 1706659200, 3600) AS hours(x)
  ON made_at <= x AND x < ended_at
GROUP BY ALL
