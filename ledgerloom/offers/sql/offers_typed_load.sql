-- uses: typed_offers
SELECT offer_index, tx_hash, nft_token_id,
  try_cast(readable_amount AS DECIMAL(38, 6)) AS amount,
  drops AS xrp_amount,
  made_at AS created_at,
  CASE
    WHEN accept_offer_hash IS NOT NULL THEN 'accepted'
    WHEN cancel_offer_hash IS NOT NULL THEN 'cancelled'
    ELSE 'open'
  END AS state,
  CASE
    WHEN offer_index IS NULL THEN 'no_index'
    WHEN made_at IS NULL THEN 'bad_date'
    WHEN try_cast(readable_amount AS DECIMAL(38, 6)) IS NULL THEN 'bad_amount'
    WHEN o.xrp_amount IS NOT NULL AND drops IS NULL THEN 'bad_xrp_amount'
    WHEN accept_offer_hash IS NOT NULL AND cancel_offer_hash IS NOT NULL THEN 'closed_twice'
  END AS problem
FROM typed_offers o
