-- uses: typed_offers, currency_codes, tickers
SELECT offer_index, tx_hash, currency, amount_issuer,
  t.quote::DOUBLE AS quote,
  try_cast(readable_amount AS DOUBLE) * t.quote::DOUBLE * 1e6 AS xrp_amount
FROM typed_offers o
JOIN currency_codes USING (currency)
LEFT JOIN (FROM tickers WHERE is_last) t ON t.request_key = code || '.' || amount_issuer
WHERE o.xrp_amount IS NULL
