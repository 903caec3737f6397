-- The offers after all changes. is_live marks those that count for live prices.
-- uses: typed_offers, typed_changes
SELECT *,
  is_open AND offer_index IS NOT NULL AND offer_index NOT IN (
    SELECT listed_id FROM id_lists WHERE list_name = 'excluded_offers'
  ) AS is_live
FROM (
  SELECT * FROM typed_offers WHERE tx_hash NOT IN (SELECT tx_hash FROM offer_changes)
  UNION ALL BY NAME
  SELECT * FROM typed_changes
  QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY change_id DESC) = 1
)
