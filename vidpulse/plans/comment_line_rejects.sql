-- Comment-log lines that cannot be parsed, with the reason.
WITH p AS (
  SELECT line, regexp_matches(line, '(?s)^[^,]*,[^,]*,.*,[^,]*$') AS has_fields,
         regexp_extract(line, '(?s)^([^,]*),([^,]*),(.*),([^,]*)$', 1) AS a,
         regexp_extract(line, '(?s)^([^,]*),([^,]*),(.*),([^,]*)$', 2) AS o,
         regexp_extract(line, '(?s)^([^,]*),([^,]*),(.*),([^,]*)$', 3) AS c,
         regexp_extract(line, '(?s)^([^,]*),([^,]*),(.*),([^,]*)$', 4) AS z
  FROM bullet_log
), t AS (
  SELECT line, has_fields,
         CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS video_id,
         CASE WHEN regexp_full_match(o, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(o AS DOUBLE) END AS offset_s,
         c AS content,
         CASE WHEN regexp_full_match(z, '[+-]?[0-9]+') THEN TRY_CAST(z AS BIGINT) END AS posted_s
  FROM p
), ok AS (
  SELECT * FROM t WHERE has_fields AND video_id IS NOT NULL AND offset_s IS NOT NULL AND posted_s IS NOT NULL
)
SELECT line, CASE WHEN NOT has_fields THEN 'fields' ELSE 'number' END AS reason
FROM t WHERE NOT (has_fields AND video_id IS NOT NULL AND offset_s IS NOT NULL AND posted_s IS NOT NULL)
