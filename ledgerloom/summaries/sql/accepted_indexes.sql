-- Every accept row with the offer index that it counts for.
SELECT coalesce(nullif(buy_offer, ''), sell_offer) AS offer_index,
  ledger_date + 946684800 AS sold_at
FROM nft_accepts
