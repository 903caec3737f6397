-- uses: typed_offers
SELECT 'accept_unlinked' AS problem, accept_hash AS tx_hash
FROM nft_accepts a ANTI JOIN nft_offers ON accept_offer_hash = accept_hash
WHERE a.ledger_date < 759974400
UNION
SELECT 'cancel_unlinked', cancel_hash
FROM nft_cancels c ANTI JOIN nft_offers ON cancel_offer_hash = cancel_hash
WHERE c.ledger_date < 759974400
UNION
SELECT 'accept_missing', tx_hash
FROM nft_offers ANTI JOIN nft_accepts ON accept_offer_hash = accept_hash
WHERE accept_offer_hash IS NOT NULL
UNION
SELECT 'cancel_missing', tx_hash
FROM nft_offers ANTI JOIN nft_cancels ON cancel_offer_hash = cancel_hash
WHERE cancel_offer_hash IS NOT NULL
UNION
SELECT 'open_but_accepted', tx_hash
FROM typed_offers
WHERE is_open AND offer_index <> '' AND offer_index IN (
  SELECT unnest([buy_offer, sell_offer]) FROM nft_accepts WHERE ledger_date < 759974400
)
UNION
SELECT 'open_but_burned', tx_hash
FROM typed_offers
WHERE is_open AND nft_token_id IN (SELECT nft_token_id FROM nft_burns WHERE ledger_date < 759974400)
