-- One row per entry of the token lists, with the hour and issuer of its page.
SELECT hour_key, issuer, unnest(nfts) AS entry FROM token_dumps
