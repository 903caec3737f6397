-- The responses, with the body as doc where the status is 200 and it is valid JSON.
SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc
FROM api_responses
