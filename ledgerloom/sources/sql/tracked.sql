-- The sheet row that counts for each issuer.
SELECT issuer_account AS issuer, taxon, project_name, website_url, twitter_url
FROM issuer_sheet
WHERE issuer_account IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issuer_account ORDER BY sheet_row) = 1
