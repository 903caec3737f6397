-- Each accept with the amounts of the offers that it took, and the price that the buyer paid.
-- uses: typed_offers
SELECT *, CASE WHEN buy_offer <> '' OR bids > 0 THEN bid ELSE ask END AS price
FROM (
  SELECT accept_hash, a.account AS taker, a.ledger_date + 946684800 AS sold_at,
    buy_offer, sell_offer, min(issuer) AS issuer, min(taxon) AS taxon,
    count(*) FILTER (NOT is_sell_offer) AS bids,
    max(drops) FILTER (NOT is_sell_offer) AS bid,
    max(drops) FILTER (is_sell_offer) AS ask
  FROM nft_accepts a
  LEFT JOIN typed_offers ON accept_offer_hash = accept_hash
  GROUP BY ALL
)
