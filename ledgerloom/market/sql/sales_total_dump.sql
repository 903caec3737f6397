-- uses: sales
SELECT '2024-01-31-00' AS hour_key, count(*) AS sale_count FROM sales
