-- uses: issuer_price_dump, token_holdings_dump
SELECT issuer, project_name, website_url AS website,
  string_split(twitter_url, '/')[-1] AS twitter,
  mid_price AS pricexrp, floor_price AS floor_price_xrp, mid_price AS mid_price_xrp,
  max_buy_offer AS max_buy_offer_xrp,
  coalesce(volume, 0)::BIGINT AS volume,
  supply, circulation, holders AS holder_count, tokens_held,
  supply * mid_price AS market_cap,
  supply - circulation AS held_0
FROM issuer_price_dump
JOIN tracked USING (issuer)
JOIN token_holdings_dump USING (issuer)
LEFT JOIN (
  SELECT issuer, sum(traded) AS volume
  FROM (
    SELECT issuer, round(sum(drops)) AS traded
    FROM tracked_offers
    WHERE accept_offer_hash IS NOT NULL
    GROUP BY issuer, nft_token_id
  )
  GROUP BY issuer
) USING (issuer)
