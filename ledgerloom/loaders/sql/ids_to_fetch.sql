-- uses: documents
SELECT list_name, listed_id, count(response_id) AS attempts,
  arg_max(http_status, response_id) AS last_status
FROM (SELECT DISTINCT * FROM id_lists WHERE list_name IN ('tx_hashes', 'addresses'))
LEFT JOIN documents
  ON request_key = listed_id AND endpoint = if(list_name = 'tx_hashes', 'tx', 'address')
GROUP BY list_name, listed_id
HAVING bool_or(
  CASE WHEN endpoint = 'tx'
    THEN (doc ->> '$.result.NFTokenID') IS NOT NULL AND json_type(doc, '$.result.meta') = 'OBJECT'
    ELSE (doc ->> '$.address') IS NOT NULL
  END
) IS NOT TRUE
