-- One row per comment element of each stored comment document.
WITH b AS (
  SELECT DISTINCT * FROM bullet_responses WHERE body IS NOT NULL
), e AS (
  SELECT fetch_id, cid, regexp_extract_all(body, '(?s)<d p="([^"]*)">(.*?)</d>', 1) AS ps, regexp_extract_all(body, '(?s)<d p="([^"]*)">(.*?)</d>', 2) AS ts FROM b
), x AS (
  SELECT fetch_id, cid, ps, ts, unnest(generate_series(1, len(ps))) AS i FROM e
)
SELECT fetch_id, cid, CAST(i AS INTEGER) AS idx,
       TRY_CAST(split_part(ps[i], ',', 1) AS DOUBLE) AS offset_s,
       TRY_CAST(split_part(ps[i], ',', 5) AS BIGINT) AS posted_s,
       ts[i] AS content
FROM x
