-- uses: posts
SELECT * FROM posts
WHERE handle IN (SELECT lower(twitter) FROM collection_snapshots WHERE hour_key = '2024-01-30-22')
