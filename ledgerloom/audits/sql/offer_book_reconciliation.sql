-- uses: book_offers, typed_offers
WITH booked AS (
  SELECT DISTINCT request_key AS project_key, offer ->> 'OfferID' AS offer_id
  FROM book_offers
  WHERE offer_id IS NOT NULL
), kept AS (
  SELECT issuer || '/' || taxon AS project_key, offer_index AS offer_id,
    bool_and(is_open) AS all_open
  FROM typed_offers
  WHERE offer_index IS NOT NULL AND project_key IN (
    SELECT request_key FROM documents WHERE endpoint = 'project_offers' AND doc IS NOT NULL
  )
  GROUP BY ALL
)
SELECT project_key, offer_id, 'stale' AS verdict
FROM kept ANTI JOIN booked USING (project_key, offer_id) WHERE all_open
UNION ALL
SELECT project_key, offer_id, 'closed_here'
FROM kept SEMI JOIN booked USING (project_key, offer_id) WHERE NOT all_open
UNION ALL
SELECT project_key, offer_id, 'missing' FROM booked ANTI JOIN kept USING (project_key, offer_id)
