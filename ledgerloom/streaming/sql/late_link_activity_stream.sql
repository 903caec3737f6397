SELECT nft_token_id,
  unnest(if(is_sell_offer, [taker, maker], [maker, taker])) AS owner_address,
  unnest(['Acquired', 'Sold']) AS action,
  activity_time, tx_hash AS create_offer_tx_hash, accept_hash AS accept_offer_tx_hash
FROM (
  SELECT accept_hash, tx_hash, nft_token_id, is_sell_offer, a.account AS taker, c.account AS maker,
    a.ledger_date + 946684800 AS activity_time
  FROM (SELECT DISTINCT * FROM nft_accepts) a
  JOIN offer_changes c ON accept_offer_hash = accept_hash
  QUALIFY row_number() OVER (
    PARTITION BY accept_hash ORDER BY is_sell_offer, tx_hash, nft_token_id, c.account
  ) = 1
)
