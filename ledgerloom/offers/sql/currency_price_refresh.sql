-- uses: typed_offers, currency_codes, tickers
WITH registry AS (
  SELECT currency, amount_issuer AS issuer, code
  FROM typed_offers
  JOIN currency_codes USING (currency)
  QUALIFY row_number() OVER (PARTITION BY currency ORDER BY made_at, offer_index, amount_issuer) = 1
)
SELECT currency, issuer, code,
  coalesce(try_cast(quote AS DECIMAL(12, 4)), 0)::DECIMAL(12, 4) AS xrp_amount,
  1706659200::BIGINT AS last_updated
FROM registry
LEFT JOIN (FROM tickers WHERE is_last) ON request_key = code || '.' || issuer
