-- uses: list_entries, tracked
SELECT hour_key, issuer, entry.nft_token_id, entry.token_owner, entry.taxon, entry.token_sequence,
  entry.transfer_fee, entry.flags, entry.uri
FROM list_entries JOIN tracked USING (issuer)
WHERE tracked.taxon IS NULL OR entry.taxon = tracked.taxon
