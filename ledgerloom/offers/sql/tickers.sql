-- Every ticker response, with its quote as written if it has one.
-- uses: documents
SELECT request_key, response_id, fetched_at,
  response_id = max(response_id) OVER (PARTITION BY request_key) AS is_last,
  CASE WHEN json_type(doc, '$.pairs[0].price_mid') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    THEN json_extract_string(doc, '$.pairs[0].price_mid') END AS quote
FROM documents
WHERE endpoint = 'ticker'
