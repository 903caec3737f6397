-- Each accept with the offer that it took. seq numbers a token's transfers from the oldest.
SELECT *, row_number() OVER (PARTITION BY nft_token_id ORDER BY moved_at, accept_hash DESC) AS seq
FROM (
  SELECT accept_hash, tx_hash, nft_token_id, a.ledger_date + 946684800 AS moved_at,
    CASE WHEN is_sell_offer THEN a.account ELSE o.account END AS buyer,
    CASE WHEN is_sell_offer THEN o.account ELSE a.account END AS seller
  FROM (SELECT DISTINCT * FROM nft_accepts) a
  JOIN nft_offers o ON accept_offer_hash = accept_hash
  QUALIFY row_number() OVER (
    PARTITION BY accept_hash ORDER BY is_sell_offer, tx_hash, nft_token_id, o.account
  ) = 1
)
