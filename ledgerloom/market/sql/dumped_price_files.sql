SELECT object_key,
  unnest(regexp_extract(
    object_key, '(?s)([^/]+)/([^/]+)/([^/]+)/(.+)', ['hour_key', 'issuer', 'kind', 'file_name']
  ))
FROM price_objects
WHERE object_key SIMILAR TO '(?s)\d{4}-\d\d-\d\d-\d\d/[^/]+/(tokens|taxons)/.+'
