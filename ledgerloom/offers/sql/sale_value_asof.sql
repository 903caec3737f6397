-- uses: typed_offers, currency_codes, tickers
WITH sales AS (
  SELECT tx_hash, currency, code || '.' || amount_issuer AS request_key,
    try_cast(readable_amount AS DECIMAL(38, 6)) AS units, a.ledger_date + 946684800 AS sold_at
  FROM typed_offers
  JOIN currency_codes USING (currency)
  JOIN (SELECT DISTINCT * FROM nft_accepts) a ON accept_hash = accept_offer_hash
), quotes AS (
  SELECT request_key, epoch_us(fetched_at) AS micros, max(response_id) AS response_id,
    arg_max(quote, response_id)::DOUBLE AS quote
  FROM tickers t
  WHERE t.quote IS NOT NULL
  GROUP BY ALL
)
SELECT tx_hash, currency, sold_at, response_id, quote, units::DOUBLE * quote * 1e6 AS value_drops
FROM sales s
ASOF LEFT JOIN quotes q ON s.request_key = q.request_key AND sold_at * 1000000 >= micros
