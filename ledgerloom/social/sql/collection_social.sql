-- uses: first_lines, tracked, posts
WITH sums AS (
  SELECT issuer,
    sum(tweets) FILTER (this_week)::BIGINT AS tweets,
    sum(retweets) FILTER (this_week)::BIGINT AS retweets,
    sum(likes) FILTER (this_week)::BIGINT AS likes,
    coalesce(sum(p.social_activity) FILTER (this_week), 0)::BIGINT AS social_activity,
    coalesce(sum(p.social_activity) FILTER (week_before), 0)::BIGINT AS previous_activity
  FROM first_lines
  SEMI JOIN tracked USING (issuer)
  LEFT JOIN (
    SELECT *, (1706655600 - created) / 86400 AS days_ago,
      days_ago BETWEEN 0 AND 7 AS this_week, days_ago BETWEEN 1 AND 8 AS week_before
    FROM posts
  ) p ON handle = lower(twitter)
  WHERE hour_key = '2024-01-30-23' AND project_name IS NOT NULL
  GROUP BY issuer
), scaled AS (
  SELECT *, nullif((SELECT max(social_activity) FROM sums), 0) AS most FROM sums
)
SELECT * EXCLUDE (most, whole), sign(social_activity - previous_activity)::INT AS direction,
  (whole + (2 * (100 * social_activity % most) + whole % 2 > most)::INT) / 100 AS share_of_max
FROM (SELECT *, 100 * social_activity // most AS whole FROM scaled)
