-- uses: book_offers, tracked
SELECT offer_id, response_id, body AS details, response_id IS NULL AS to_fetch
FROM (
  SELECT DISTINCT offer ->> 'OfferID' AS offer_id
  FROM book_offers
  WHERE split_part(request_key, '/', 1) IN (SELECT issuer FROM tracked)
)
LEFT JOIN (
  SELECT * FROM documents
  WHERE endpoint = 'offer_detail' AND doc IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY response_id) = 1
) ON request_key = offer_id
WHERE offer_id IS NOT NULL
