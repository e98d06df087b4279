-- Live job over the counter log: the live list side by side per closed 5-minute window.
WITH p AS (
  SELECT string_split(line, ',') AS f FROM stat_log
), t AS (
  SELECT len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS video_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS likes,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS dislikes,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS views,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS shares,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS coins,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS comment_count,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS ts_ms
  FROM p
), listed AS (
  SELECT DISTINCT video_id FROM watchlist WHERE list_name = 'live'
), s AS (
  SELECT video_id, views, ts_ms FROM t
  WHERE n >= 8 AND video_id IS NOT NULL AND likes IS NOT NULL AND dislikes IS NOT NULL AND views IS NOT NULL
    AND shares IS NOT NULL AND coins IS NOT NULL AND comment_count IS NOT NULL AND ts_ms IS NOT NULL
    AND video_id IN (SELECT video_id FROM listed)
), a AS (
  SELECT video_id, views, ts_ms, (ts_ms // 120000 - i) * 120000 + 300000 AS window_end_ms FROM s, range(3) r(i)
), w AS (
  SELECT DISTINCT window_end_ms FROM a WHERE ts_ms < window_end_ms AND window_end_ms <= (SELECT max(ts_ms) FROM s)
), m AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth,
         (max(views) - min(views))::DOUBLE / nullif(max(views), 0)::DOUBLE AS growth_ratio
  FROM a WHERE ts_ms < window_end_ms GROUP BY ALL
)
SELECT w.window_end_ms, l.video_id, m.total_views, m.growth,
       round((100.0::DOUBLE * m.growth / nullif(m.total_views, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS growth_pct
FROM w JOIN listed l ON true
LEFT JOIN m ON m.window_end_ms = w.window_end_ms AND m.video_id = l.video_id
