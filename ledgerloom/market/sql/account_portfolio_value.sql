-- uses: list_entries, typed_offers
SELECT token_owner AS account, count(*) AS holdings, count(ask) AS priced_holdings,
  coalesce(sum(ask), 0) / 1e6 AS value_xrp
FROM (
  SELECT DISTINCT entry.nft_token_id, entry.token_owner, entry.issuer, entry.taxon
  FROM list_entries
  WHERE hour_key = '2024-01-31-00' AND entry.token_owner IS NOT NULL
)
LEFT JOIN (
  SELECT issuer, taxon, min(drops) AS ask
  FROM typed_offers ANTI JOIN nft_burns USING (nft_token_id)
  WHERE is_open AND is_sell_offer AND drops <> 0
  GROUP BY ALL
) USING (issuer, taxon)
GROUP BY token_owner
