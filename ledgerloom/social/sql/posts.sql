-- Each post as last fetched.
SELECT *, lower(user_name) AS handle, epoch(created_at::TIMESTAMP) AS created,
  1::BIGINT AS tweets,
  coalesce(public_metrics.retweet_count, 0) AS retweets,
  coalesce(public_metrics.like_count, 0) AS likes,
  tweets + retweets + likes AS social_activity
FROM social_posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
