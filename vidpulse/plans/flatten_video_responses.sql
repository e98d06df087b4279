-- Successful video replies (JSON object, code 0, object data) as flat rows.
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
)
SELECT r.fetch_id, r.video_id, r.fetched_ms, r.aid, r.cid,
       json_extract_string(r.body, '$.data.title') AS title,
       json_extract_string(r.body, '$.data.owner.name') AS owner,
       TRY_CAST(json_extract_string(r.body, '$.data.ctime') AS BIGINT) AS created_s,
       TRY_CAST(json_extract_string(r.body, '$.data.duration') AS BIGINT) AS duration_s,
       TRY_CAST(json_extract_string(r.body, '$.data.stat.view') AS BIGINT) AS views,
       TRY_CAST(json_extract_string(r.body, '$.data.stat.like') AS BIGINT) AS likes,
       TRY_CAST(json_extract_string(r.body, '$.data.stat.dislike') AS BIGINT) AS dislikes,
       TRY_CAST(json_extract_string(r.body, '$.data.stat.share') AS BIGINT) AS shares,
       TRY_CAST(json_extract_string(r.body, '$.data.stat.coin') AS BIGINT) AS coins
FROM r WHERE r.good
