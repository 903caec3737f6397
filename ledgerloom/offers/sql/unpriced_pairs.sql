-- uses: currency_codes
SELECT currency, amount_issuer, code, code || '.' || amount_issuer AS request_key,
  count(*) AS offers
FROM nft_offers
JOIN currency_codes USING (currency)
WHERE xrp_amount IS NULL
GROUP BY ALL
