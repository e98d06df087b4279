-- Full comment documents that share no comment with the one before of their cid.
WITH d AS (
  SELECT DISTINCT b.fetch_id, b.cid, v.video_id, v.fetched_ms, b.body, TRY_CAST(nullif(regexp_extract(b.body, '<maxlimit>([0-9]+)</maxlimit>', 1), '') AS BIGINT) AS n
  FROM bullet_responses b JOIN video_responses v USING (fetch_id)
), e AS (
  SELECT *, list_distinct(regexp_extract_all(body, '(?s)<d p="([^"]*)">(.*?)</d>')) AS comments,
         list_transform(regexp_extract_all(body, '(?s)<d p="([^"]*)">(.*?)</d>', 1), lambda p: TRY_CAST(split_part(p, ',', 5) AS BIGINT)) AS posted
  FROM d WHERE n > 0
), l AS (
  SELECT *, lag(fetch_id) OVER w AS prev_fetch_id, lag(comments) OVER w AS prev_comments, lag(list_max(posted)) OVER w AS from_s
  FROM e WINDOW w AS (PARTITION BY cid ORDER BY fetched_ms, fetch_id)
)
SELECT fetch_id, prev_fetch_id, video_id, from_s, list_min(posted) AS to_s FROM l
WHERE prev_fetch_id IS NOT NULL AND len(comments) >= n AND NOT list_has_any(comments, prev_comments)
