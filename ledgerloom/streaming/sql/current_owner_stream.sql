-- uses: current_owner_catchup
SELECT * FROM current_owner_catchup
JOIN (SELECT nft_token_id, count(*) AS transfers FROM transfers GROUP BY ALL) USING (nft_token_id)
