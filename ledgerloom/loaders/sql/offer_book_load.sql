-- uses: book_offers, tracked
SELECT DISTINCT offer ->> 'OfferID' AS offer_id, offer ->> 'NFTokenID' AS token_id,
  split_part(request_key, '/', 1) AS issuer,
  try_cast(split_part(request_key, '/', 2) AS BIGINT) AS taxon,
  offer_type,
  CASE WHEN json_type(offer, '$.Amount') = 'VARCHAR' THEN offer ->> 'Amount' END AS amount_xrp,
  offer ->> '$.Amount.value' AS amount_value,
  offer ->> '$.Amount.issuer' AS amount_issuer,
  offer ->> '$.Amount.currency' AS amount_currency
FROM book_offers
WHERE request_key SIMILAR TO '[^/]*/ *[+-]?\d+ *' AND taxon IS NOT NULL
  AND split_part(request_key, '/', 1) IN (SELECT issuer FROM tracked)
