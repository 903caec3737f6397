-- uses: token_sales_backfill
SELECT * FROM token_sales_backfill
