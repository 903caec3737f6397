-- uses: typed_offers
SELECT nft_token_id,
  min(drops) FILTER (NOT barred AND is_sell_offer AND drops <> 0)::DOUBLE AS floor_price,
  max(drops) FILTER (NOT barred AND NOT is_sell_offer)::DOUBLE AS max_buy_offer,
  count(*) FILTER (NOT barred) AS open_offers,
  count(*) FILTER (barred) AS barred_offers
FROM (
  SELECT *,
    offer_index IS NULL OR offer_index IN (
      SELECT listed_id FROM id_lists WHERE list_name = 'excluded_offers'
    ) AS barred
  FROM typed_offers
  WHERE is_open
)
GROUP BY nft_token_id
