-- Each change once, with its amount in drops and whether it leaves the offer open.
SELECT DISTINCT *,
  CASE WHEN trim(xrp_amount, ' ') SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    THEN try_cast(xrp_amount AS DECIMAL(38, 6)) END AS drops,
  accept_offer_hash IS NULL AND cancel_offer_hash IS NULL AS is_open
FROM offer_changes
