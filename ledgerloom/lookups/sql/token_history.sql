-- uses: typed_offers
WITH combinations AS (
  SELECT DISTINCT nft_token_id, o.account, is_sell_offer, accept_offer_hash, cancel_offer_hash,
    o.ledger_date, made_at,
    a.account AS accepter, a.ledger_date + 946684800 AS accepted_at,
    c.account AS canceller, c.ledger_date + 946684800 AS cancelled_at,
    b.account AS burner, b.ledger_date + 946684800 AS burned_at
  FROM typed_offers o
  LEFT JOIN nft_accepts a ON accept_hash = accept_offer_hash
  LEFT JOIN nft_cancels c ON cancel_hash = cancel_offer_hash
  LEFT JOIN nft_burns b USING (nft_token_id)
), happenings AS (
  SELECT nft_token_id, 'CREATE_OFFER' AS action, account, is_sell_offer, made_at AS event_time
  FROM combinations
  UNION ALL SELECT nft_token_id, 'ACCEPT_OFFER', accepter, NULL, accepted_at FROM combinations
  UNION ALL SELECT nft_token_id, 'CANCEL_OFFER', canceller, NULL, cancelled_at FROM combinations
  UNION ALL SELECT nft_token_id, 'TOKEN_BURN', burner, NULL, burned_at FROM combinations
)
SELECT nft_token_id,
  row_number() OVER (
    PARTITION BY nft_token_id ORDER BY event_time DESC NULLS LAST, action, account, is_sell_offer
  ) AS seq,
  action, account, is_sell_offer, event_time
FROM happenings
WHERE account IS NOT NULL
