-- uses: documents
WITH fetched AS (
  SELECT request_key AS tx_hash, true AS was_fetched,
    arg_min(json_extract_string(doc, '$.result.meta.offer_id'), response_id) AS offer_index
  FROM documents
  WHERE endpoint = 'tx'
  GROUP BY request_key
)
SELECT tx_hash, offer_index, rows_affected,
  CASE
    WHEN offer_index IS NOT NULL THEN 'repaired'
    WHEN was_fetched THEN 'no_index'
    ELSE 'not_fetched'
  END AS verdict
FROM (
  SELECT tx_hash, count(*) AS rows_affected FROM nft_offers WHERE offer_index IS NULL GROUP BY ALL
)
LEFT JOIN fetched USING (tx_hash)
