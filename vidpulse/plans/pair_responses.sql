-- Each good reply with a cid, linked to the comment document of the same poll and cid.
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
SELECT r.fetch_id, r.video_id, r.fetched_ms, r.cid, b.body AS xml
FROM r LEFT JOIN b ON b.fetch_id = r.fetch_id AND b.cid = r.cid
WHERE r.good AND r.cid IS NOT NULL
