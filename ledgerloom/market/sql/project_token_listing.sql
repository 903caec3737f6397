-- uses: list_entries
SELECT DISTINCT entry.nft_token_id, entry.issuer, entry.uri, entry.taxon
FROM list_entries
WHERE entry.taxon IS NOT NULL
