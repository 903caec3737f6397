-- uses: typed_offers
WITH sides AS (
  SELECT accept_offer_hash AS accept_hash, * FROM typed_offers
  QUALIFY row_number() OVER (
    PARTITION BY accept_offer_hash, is_sell_offer
    ORDER BY tx_hash, nft_token_id, account, drops DESC NULLS LAST
  ) = 1
), settled AS (
  SELECT a.accept_hash, a.ledger_date, coalesce(b.nft_token_id, s.nft_token_id) AS token,
    coalesce(b.account, a.account) AS buyer, coalesce(s.account, a.account) AS seller,
    if(b.account NOTNULL, b.drops, s.drops) AS payment,
    if(s.account NOTNULL, s.drops, b.drops) AS receipt
  FROM (SELECT DISTINCT * FROM nft_accepts) a
  LEFT JOIN sides b ON b.accept_hash = a.accept_hash AND NOT b.is_sell_offer
  LEFT JOIN sides s ON s.accept_hash = a.accept_hash AND s.is_sell_offer
), resales AS (
  SELECT seller, receipt, lag(payment) OVER in_turn AS cost FROM settled WHERE token NOTNULL
  WINDOW in_turn AS (PARTITION BY token ORDER BY ledger_date, accept_hash DESC)
  QUALIFY seller = lag(buyer) OVER in_turn
)
SELECT seller AS account, count(*) AS resales,
  count(*) FILTER (cost > 0 AND receipt > 0) AS priced_resales,
  coalesce(sum(cost) FILTER (cost > 0 AND receipt > 0), 0) AS paid,
  coalesce(sum(receipt) FILTER (cost > 0 AND receipt > 0), 0) AS received,
  received - paid AS profit
FROM resales
GROUP BY seller
