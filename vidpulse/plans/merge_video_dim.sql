-- The video dimension plus, for each data.aid it lacks, the values of its earliest good poll.
WITH v AS (
  SELECT DISTINCT * FROM video_responses
), r AS (
  SELECT fetch_id, video_id, fetched_ms, body,
         body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
           AND TRY_CAST(json_extract_string(body, '$.code') AS BIGINT) = 0
           AND json_type(body, '$.data') = 'OBJECT' AS good,
         TRY_CAST(json_extract_string(body, '$.data.aid') AS BIGINT) AS aid,
         TRY_CAST(json_extract_string(body, '$.data.cid') AS BIGINT) AS cid
  FROM v
), b AS (
  SELECT DISTINCT * FROM bullet_responses
), kept AS (
  SELECT r.*, CASE WHEN r.cid IS NULL THEN 0 ELSE len(regexp_extract_all(b.body, '(?s)<d p="([^"]*)">(.*?)</d>', 0)) END::BIGINT AS comment_count
  FROM r LEFT JOIN b ON b.fetch_id = r.fetch_id AND b.cid = r.cid
  WHERE r.good AND (r.cid IS NULL OR b.body IS NOT NULL)
), firsts AS (
  SELECT aid AS video_id, json_extract_string(body, '$.data.title') AS title,
         json_extract_string(body, '$.data.owner.name') AS owner,
         TRY_CAST(json_extract_string(body, '$.data.ctime') AS BIGINT) AS created_s,
         TRY_CAST(json_extract_string(body, '$.data.duration') AS BIGINT) AS duration_s,
         row_number() OVER (PARTITION BY aid ORDER BY fetched_ms, fetch_id) AS rn
  FROM kept WHERE aid IS NOT NULL
)
SELECT * FROM video_dim
UNION ALL
SELECT video_id, title, owner, created_s, duration_s FROM firsts
WHERE rn = 1 AND video_id NOT IN (SELECT video_id FROM video_dim)
