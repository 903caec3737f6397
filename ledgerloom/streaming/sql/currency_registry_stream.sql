SELECT currency, amount_issuer AS issuer, 0::DECIMAL(12, 4) AS xrp_amount,
  floor(epoch(changed_at))::BIGINT AS last_updated
FROM offer_changes
WHERE currency <> ''
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY change_id) = 1
