-- uses: tracked_posts
SELECT measure, x, y::BIGINT AS y
FROM (
  UNPIVOT (
    SELECT x, coalesce(sum(tweets), 0) AS tweets, coalesce(sum(retweets), 0) AS retweets,
      coalesce(sum(likes), 0) AS likes, coalesce(sum(social_activity), 0) AS social_activity
    FROM generate_series(1706655600 - 7 * 86400, 1706655600, 3600) AS hours(x)
    LEFT JOIN tracked_posts ON created > x - 7 * 86400 AND created <= x
    GROUP BY x
  ) ON tweets, retweets, likes, social_activity INTO NAME measure VALUE y
)
