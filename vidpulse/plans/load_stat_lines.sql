-- Counter-log lines with eight strict 64-bit integer fields (later fields ignored), typed.
WITH p AS (
  SELECT line, string_split(line, ',') AS f FROM stat_log
), t AS (
  SELECT line, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS video_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS likes,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS dislikes,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS views,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS shares,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS coins,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS comment_count,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS ts_ms
  FROM p
), ok AS (
  SELECT * FROM t WHERE n >= 8 AND video_id IS NOT NULL AND likes IS NOT NULL AND dislikes IS NOT NULL
    AND views IS NOT NULL AND shares IS NOT NULL AND coins IS NOT NULL AND comment_count IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT video_id, likes, dislikes, views, shares, coins, comment_count, ts_ms FROM ok
