-- Versions of each video's description, numbered in time.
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
), good AS (
  SELECT r.*, CAST(timestamp '1970-01-01' + to_milliseconds(fetched_ms + 28800000) AS DATE) AS day, TRY_CAST(json_extract_string(body, '$.data.stat.view') AS BIGINT) AS views,
         json_extract_string(body, '$.data.title') AS title
  FROM r WHERE r.good AND (r.cid IS NULL OR EXISTS (SELECT 1 FROM bullet_responses b WHERE b.fetch_id = r.fetch_id AND b.cid = r.cid AND b.body IS NOT NULL))
), p AS (
  SELECT aid AS video_id, fetched_ms, fetch_id, views, title, json_extract_string(body, '$.data.owner.name') AS owner,
         TRY_CAST(json_extract_string(body, '$.data.ctime') AS BIGINT) AS created_s, TRY_CAST(json_extract_string(body, '$.data.duration') AS BIGINT) AS duration_s
  FROM good WHERE aid IS NOT NULL
), m AS (
  SELECT *, row(title, owner, created_s, duration_s)::VARCHAR IS DISTINCT FROM lag(row(title, owner, created_s, duration_s)::VARCHAR) OVER w AS starts FROM p
  WINDOW w AS (PARTITION BY video_id ORDER BY fetched_ms, fetch_id)
), n AS (
  SELECT *, sum(starts::INTEGER) OVER (PARTITION BY video_id ORDER BY fetched_ms, fetch_id) AS version FROM m
), first AS (
  SELECT * FROM n WHERE starts
)
SELECT f.video_id, f.version::INTEGER AS version, f.title, f.owner, f.created_s, f.duration_s, f.fetched_ms AS from_ms, g.fetched_ms AS until_ms,
       CASE WHEN g.video_id IS NOT NULL THEN g.views ELSE (SELECT views FROM p WHERE p.video_id = f.video_id ORDER BY fetched_ms DESC, fetch_id DESC LIMIT 1) END - f.views AS views_gained
FROM first f LEFT JOIN first g ON g.video_id = f.video_id AND g.version = f.version + 1
