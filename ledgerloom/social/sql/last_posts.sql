-- uses: posts
SELECT handle,
  row_number() OVER (PARTITION BY handle ORDER BY created DESC, post_id DESC)::INT AS seq,
  post_id, floor(created)::BIGINT AS posted_at, post_text
FROM posts
QUALIFY seq <= 100
