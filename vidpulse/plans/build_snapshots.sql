-- One counter snapshot per good poll whose comment request succeeded (or that names no cid).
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
)
SELECT r.video_id, TRY_CAST(json_extract_string(r.body, '$.data.stat.like') AS BIGINT) AS likes,
       TRY_CAST(json_extract_string(r.body, '$.data.stat.dislike') AS BIGINT) AS dislikes,
       TRY_CAST(json_extract_string(r.body, '$.data.stat.view') AS BIGINT) AS views,
       TRY_CAST(json_extract_string(r.body, '$.data.stat.share') AS BIGINT) AS shares,
       TRY_CAST(json_extract_string(r.body, '$.data.stat.coin') AS BIGINT) AS coins, r.comment_count, r.fetched_ms AS ts_ms FROM kept r
