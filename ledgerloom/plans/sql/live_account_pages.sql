WITH moves AS (
  SELECT accept_hash, nft_token_id, a.ledger_date + 946684800 AS event_time,
    if(is_sell_offer, a.account, o.account) AS buyer,
    if(is_sell_offer, o.account, a.account) AS seller
  FROM (SELECT DISTINCT * FROM nft_accepts) a
  JOIN (FROM nft_offers UNION ALL BY NAME FROM offer_changes) o ON accept_offer_hash = accept_hash
  QUALIFY row_number() OVER (
    PARTITION BY accept_hash ORDER BY is_sell_offer, tx_hash, nft_token_id, o.account
  ) = 1
), items(listing, account, nft_token_id, action, event_time) AS (
  SELECT 'activity', buyer, nft_token_id, 'Acquired', event_time FROM moves
  UNION
  SELECT 'activity', seller, nft_token_id, 'Sold', event_time FROM moves
  UNION
  SELECT 'holdings', first(buyer ORDER BY event_time DESC, accept_hash), nft_token_id, 'Acquired',
    max(event_time)
  FROM moves GROUP BY nft_token_id
)
SELECT listing, account, seq, (seq + 9) // 10 AS page, nft_token_id, action, event_time
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY listing, account ORDER BY event_time DESC, nft_token_id, action
  ) AS seq
  FROM items
)
