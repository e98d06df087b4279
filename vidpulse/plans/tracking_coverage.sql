-- Polls made and succeeded per listed or polled video, the last good one and the longest gap.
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
  SELECT r.video_id, r.fetched_ms, r.fetched_ms - lag(r.fetched_ms) OVER (PARTITION BY r.video_id ORDER BY r.fetched_ms) AS gap
  FROM r WHERE r.good AND (r.cid IS NULL OR EXISTS (SELECT 1 FROM bullet_responses b WHERE b.fetch_id = r.fetch_id AND b.cid = r.cid AND b.body IS NOT NULL))
), listed AS (
  SELECT DISTINCT TRY_CAST(nullif(regexp_extract(url, 'av([0-9]+)', 1), '') AS BIGINT) AS video_id FROM watch_urls
), ids AS (
  SELECT video_id FROM listed WHERE video_id IS NOT NULL UNION SELECT video_id FROM v
)
SELECT i.video_id, i.video_id IN (SELECT video_id FROM listed WHERE video_id IS NOT NULL) AS listed,
       (SELECT count(*) FROM v WHERE v.video_id = i.video_id) AS n_polls, (SELECT count(*) FROM good g WHERE g.video_id = i.video_id) AS n_good,
       (SELECT max(fetched_ms) FROM good g WHERE g.video_id = i.video_id) AS last_good_ms, (SELECT max(gap) FROM good g WHERE g.video_id = i.video_id) AS longest_gap_ms
FROM ids i
