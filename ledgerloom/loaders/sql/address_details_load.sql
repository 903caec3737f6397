-- uses: documents
SELECT doc ->> 'address' AS address,
  if(json_type(doc, 'xAddress') = 'VARCHAR', doc ->> 'xAddress', NULL) AS xaddress,
  try_cast(
    if(json_type(doc, 'inception') LIKE '%BIGINT', doc ->> 'inception', NULL) AS BIGINT
  ) AS inception,
  try_cast(
    if(json_type(doc, 'initial_balance') LIKE '%BIGINT', doc ->> 'initial_balance', NULL) AS BIGINT
  ) AS initial_balance,
  if(json_type(doc, 'genesis') = 'BOOLEAN', doc ->> 'genesis', NULL)::BOOLEAN AS genesis,
  if(json_type(doc, 'service') = 'VARCHAR', doc ->> 'service', NULL) AS service,
  if(json_type(doc, 'username') = 'VARCHAR', doc ->> 'username', NULL) AS username,
  if(json_type(doc, 'verified_domain') = 'VARCHAR', doc ->> 'verified_domain', NULL)
    AS verified_domain,
  if(json_type(doc, 'ledger_info') = 'VARCHAR', doc ->> 'ledger_info', NULL) AS ledger_info
FROM documents
WHERE endpoint = 'address'
  AND request_key IN (SELECT listed_id FROM id_lists WHERE list_name = 'addresses')
  AND address IS NOT NULL
  AND address NOT IN (SELECT listed_id FROM id_lists WHERE list_name = 'loaded_addresses')
  AND list_has_all(json_keys(doc), [
    'xAddress', 'inception', 'initial_balance', 'genesis', 'service', 'username',
    'verified_domain', 'ledger_info'
  ])
QUALIFY row_number() OVER (PARTITION BY address ORDER BY response_id) = 1
