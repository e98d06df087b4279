-- The exact new-comment rows; the approximate filter must return them all here (64-bit fingerprints).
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
), e AS (
  SELECT r.fetch_id, r.video_id, r.fetched_ms,
         regexp_extract_all(b.body, '(?s)<d p="([^"]*)">(.*?)</d>', 1) AS ps, regexp_extract_all(b.body, '(?s)<d p="([^"]*)">(.*?)</d>', 2) AS ts
  FROM r JOIN b ON b.fetch_id = r.fetch_id AND b.cid = r.cid
  WHERE r.good AND b.body IS NOT NULL
), x AS (
  SELECT *, unnest(generate_series(1, len(ps))) AS i FROM e
), el AS (
  SELECT fetch_id, CAST(i AS INTEGER) AS idx, fetched_ms, video_id,
         TRY_CAST(split_part(ps[i], ',', 1) AS DOUBLE) AS offset_s, ts[i] AS content,
         TRY_CAST(split_part(ps[i], ',', 5) AS BIGINT) AS posted_s
  FROM x
)
SELECT fetch_id, idx, video_id, offset_s, content, posted_s FROM (
  SELECT *, first_value(fetch_id) OVER (PARTITION BY video_id, offset_s, content, posted_s
                                        ORDER BY fetched_ms, fetch_id) AS first_fetch
  FROM el
) WHERE fetch_id = first_fetch
