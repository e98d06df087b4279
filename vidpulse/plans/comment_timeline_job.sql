-- Timeline rows of valid comment-log lines of videos on the timeline watchlist.
WITH p AS (
  SELECT regexp_matches(line, '(?s)^[^,]*,[^,]*,.*,[^,]*$') AS has_fields,
         regexp_extract(line, '(?s)^([^,]*),([^,]*),(.*),([^,]*)$', 1) AS a,
         regexp_extract(line, '(?s)^([^,]*),([^,]*),(.*),([^,]*)$', 2) AS o,
         regexp_extract(line, '(?s)^([^,]*),([^,]*),(.*),([^,]*)$', 3) AS content,
         regexp_extract(line, '(?s)^([^,]*),([^,]*),(.*),([^,]*)$', 4) AS z
  FROM bullet_log
), c AS (
  SELECT CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS video_id,
         CASE WHEN regexp_full_match(o, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(o AS DOUBLE) END AS offset_s,
         content,
         CASE WHEN regexp_full_match(z, '[+-]?[0-9]+') THEN TRY_CAST(z AS BIGINT) END AS posted_s,
         has_fields
  FROM p
)
SELECT round((c.offset_s / nullif(d.duration_s, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS position,
       c.posted_s, c.video_id,
       length(regexp_replace(c.content, '[\x{10000}-\x{10FFFF}]', 'xx', 'g'))::BIGINT AS content_len,
       c.content
FROM c LEFT JOIN video_dim d ON d.video_id = c.video_id
WHERE c.has_fields AND c.video_id IS NOT NULL AND c.offset_s IS NOT NULL AND c.posted_s IS NOT NULL
  AND c.video_id IN (SELECT video_id FROM watchlist WHERE list_name = 'timeline')
