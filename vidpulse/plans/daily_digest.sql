-- One line for each local day of polls.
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
), b AS (
  SELECT DISTINCT * FROM bullet_responses WHERE body IS NOT NULL
), e AS (
  SELECT g.fetch_id, g.video_id, g.fetched_ms, g.day, unnest(regexp_extract_all(b.body, '(?s)<d p="([^"]*)">(.*?)</d>', 1)) AS p,
         unnest(regexp_extract_all(b.body, '(?s)<d p="([^"]*)">(.*?)</d>', 2)) AS t
  FROM good g JOIN b ON b.fetch_id = g.fetch_id AND b.cid = g.cid
), f AS (
  SELECT day, fetch_id, first_value(fetch_id) OVER (PARTITION BY video_id, t, TRY_CAST(split_part(p, ',', 1) AS DOUBLE), TRY_CAST(split_part(p, ',', 5) AS BIGINT)
                                                    ORDER BY fetched_ms, fetch_id) AS first_fetch FROM e
), gain AS (
  SELECT *, coalesce(views - last_value(views IGNORE NULLS) OVER (PARTITION BY video_id ORDER BY fetched_ms, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gain FROM good
), top AS (
  SELECT day, video_id, sum(gain) AS gain, arg_max(coalesce(title, ''), (fetched_ms, fetch_id)) AS title FROM gain GROUP BY ALL
), days AS (
  SELECT CAST(timestamp '1970-01-01' + to_milliseconds(fetched_ms + 28800000) AS DATE) AS day, count(*) AS n_polls FROM v GROUP BY 1
)
SELECT day, n_polls, (SELECT count(*) FROM good g WHERE g.day = d.day) AS n_good, (SELECT count(*) FROM f WHERE f.day = d.day AND fetch_id = first_fetch) AS new_comments,
       coalesce((SELECT sum(gain) FROM gain g WHERE g.day = d.day), 0)::BIGINT AS views_gained,
       (SELECT arg_min(video_id, (-gain, video_id)) FROM top WHERE top.day = d.day) AS top_video_id, (SELECT arg_min(title, (-gain, video_id)) FROM top WHERE top.day = d.day) AS top_title
FROM days d
