-- The exported offers with their amount in drops, their time and whether they are open.
SELECT *,
  CASE WHEN trim(xrp_amount, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    THEN try_cast(xrp_amount AS DECIMAL(38, 6)) END AS drops,
  CASE WHEN trim(amount, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    THEN amount END AS readable_amount,
  CASE WHEN trim(ledger_date, ' ') SIMILAR TO '[+-]?\d+'
    THEN try_cast(ledger_date AS BIGINT) + 946684800 END AS made_at,
  accept_offer_hash IS NULL AND cancel_offer_hash IS NULL AS is_open
FROM nft_offers
