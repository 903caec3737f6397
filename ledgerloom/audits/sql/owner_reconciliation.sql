-- uses: list_entries, current_owner_catchup
SELECT nft_token_id, owner_address AS ledger_owner, listed_owner,
  CASE
    WHEN owner_address IS NULL THEN 'never_traded'
    WHEN listed_owner IS NULL THEN 'owner_unknown'
    WHEN lower(owner_address) = lower(listed_owner) THEN 'same'
    ELSE 'different'
  END AS verdict
FROM (
  SELECT entry.nft_token_id, min(entry.token_owner) AS listed_owner
  FROM list_entries
  WHERE hour_key = '2024-01-31-00'
  GROUP BY ALL
)
LEFT JOIN current_owner_catchup USING (nft_token_id)
