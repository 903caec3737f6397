-- uses: typed_offers
SELECT issuer, taxon, side, row_number() OVER best_first AS price_rank, price, count(*) AS tokens,
  (sum(count(*)) OVER best_first)::BIGINT AS cumulative_tokens,
  sum(sum(price)) OVER best_first AS cumulative_value
FROM (
  SELECT issuer, taxon, if(is_sell_offer, 'ask', 'bid') AS side,
    if(is_sell_offer, min(drops), max(drops)) AS price
  FROM typed_offers ANTI JOIN nft_burns USING (nft_token_id)
  WHERE is_open AND issuer NOTNULL AND taxon NOTNULL AND drops > 0
  GROUP BY issuer, taxon, is_sell_offer, nft_token_id
)
GROUP BY issuer, taxon, side, price
WINDOW best_first AS (PARTITION BY issuer, taxon, side ORDER BY if(side = 'ask', price, -price))
