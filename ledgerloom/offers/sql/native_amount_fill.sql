SELECT offer_index, tx_hash, currency,
  CASE WHEN o.xrp_amount IS NULL AND currency = '' THEN amount ELSE o.xrp_amount END AS xrp_amount,
  coalesce(o.xrp_amount IS NULL AND currency = '', false) AS was_updated
FROM nft_offers o
