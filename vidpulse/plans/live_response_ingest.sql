-- Each poll whose comment document arrived (or that names none), and how many of its comments no earlier poll held.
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
  SELECT r.*, regexp_extract_all(b.body, '(?s)<d p="([^"]*)">(.*?)</d>', 1) AS ps, regexp_extract_all(b.body, '(?s)<d p="([^"]*)">(.*?)</d>', 2) AS ts
  FROM r LEFT JOIN b ON b.fetch_id = r.fetch_id AND b.cid = r.cid
  WHERE r.good AND (r.cid IS NULL OR b.body IS NOT NULL)
), x AS (
  SELECT *, unnest(generate_series(1, len(ps))) AS i FROM kept
), el AS (
  SELECT fetch_id, first_value(fetch_id) OVER (
    PARTITION BY video_id, TRY_CAST(split_part(ps[i], ',', 1) AS DOUBLE), ts[i], TRY_CAST(split_part(ps[i], ',', 5) AS BIGINT)
    ORDER BY fetched_ms, fetch_id) AS first_fetch
  FROM x
)
SELECT fetch_id, video_id, fetched_ms AS ts_ms, TRY_CAST(json_extract_string(body, '$.data.stat.view') AS BIGINT) AS views,
       CAST(coalesce(len(ps), 0) AS BIGINT) AS comment_count,
       (SELECT count(*) FROM el WHERE el.fetch_id = kept.fetch_id AND el.first_fetch = kept.fetch_id) AS new_count
FROM kept
