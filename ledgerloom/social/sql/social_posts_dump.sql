-- uses: tracked_posts
SELECT post_id, floor(created)::BIGINT AS posted_at, user_name, tweets, retweets, likes,
  social_activity, profile_image_url
FROM tracked_posts
WHERE created BETWEEN 1706655600 - 8 * 86400 AND 1706655600
