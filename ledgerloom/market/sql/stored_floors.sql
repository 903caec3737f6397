-- The floor price, in XRP, of every price file that has one.
SELECT object_key, json_extract_string(doc, '$.floor_price')::DOUBLE / 1e6 AS floor_xrp
FROM (SELECT object_key, CASE WHEN json_valid(body) THEN body END AS doc FROM price_objects)
WHERE json_type(doc, '$.floor_price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
