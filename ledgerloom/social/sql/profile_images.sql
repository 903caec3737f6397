SELECT DISTINCT lower(user_name) AS handle, profile_image_url,
  replace(coalesce(profile_image_url, ''), 'normal', '400x400') AS logo_url,
  replace(coalesce(profile_image_url, ''), 'normal', '1500x500') AS banner_url
FROM social_posts
