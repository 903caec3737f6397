-- Every offer on a readable page of a book, as JSON.
-- uses: documents
SELECT request_key, 'buy' AS offer_type,
  unnest(json_extract(doc, '$.data.offers[*].buy[*]')) AS offer
FROM documents WHERE endpoint = 'project_offers'
UNION ALL
SELECT request_key, 'sell', unnest(json_extract(doc, '$.data.offers[*].sell[*]'))
FROM documents WHERE endpoint = 'project_offers'
