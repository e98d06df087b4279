-- Closed 5-minute windows (sliding by 2): windows ending at or before the largest ts_ms, videos with a counter.
WITH s AS (
  SELECT video_id, views, ts_ms FROM view_snapshots
), a AS (
  SELECT video_id, views, ts_ms, (ts_ms // 120000 - i) * 120000 + 300000 AS window_end_ms FROM s, range(3) r(i)
), m AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth,
         (max(views) - min(views))::DOUBLE / nullif(max(views), 0)::DOUBLE AS growth_ratio
  FROM a WHERE ts_ms < window_end_ms AND views IS NOT NULL GROUP BY ALL
)
SELECT * FROM m WHERE window_end_ms <= (SELECT max(ts_ms) FROM view_snapshots)
