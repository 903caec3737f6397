-- uses: posts
SELECT h.handle, x,
  count(post_id) AS tweets,
  coalesce(sum(retweets), 0)::BIGINT AS retweets,
  coalesce(sum(likes), 0)::BIGINT AS likes,
  coalesce(sum(social_activity), 0)::BIGINT AS social_activity
FROM (
  SELECT handle, unnest(generate_series(1706050800, 1706655600, 3600)) AS x
  FROM (SELECT DISTINCT handle FROM posts)
) h
LEFT JOIN posts p ON p.handle = h.handle AND created > x - 7 * 86400 AND created <= x
GROUP BY h.handle, x
