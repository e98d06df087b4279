-- The live list side by side per closed 5-minute window holding a live row (NULL views included).
WITH listed AS (
  SELECT DISTINCT video_id FROM watchlist WHERE list_name = 'live'
), s AS (
  SELECT video_id, views, ts_ms FROM view_snapshots WHERE video_id IN (SELECT video_id FROM listed)
), a AS (
  SELECT video_id, views, ts_ms, (ts_ms // 120000 - i) * 120000 + 300000 AS window_end_ms FROM s, range(3) r(i)
), w AS (
  SELECT DISTINCT window_end_ms FROM a
  WHERE ts_ms < window_end_ms AND window_end_ms <= (SELECT max(ts_ms) FROM s)
), m AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth,
         (max(views) - min(views))::DOUBLE / nullif(max(views), 0)::DOUBLE AS growth_ratio
  FROM a WHERE ts_ms < window_end_ms AND views IS NOT NULL GROUP BY ALL
)
SELECT w.window_end_ms, l.video_id, m.total_views, m.growth,
       round((100.0::DOUBLE * m.growth / nullif(m.total_views, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS growth_pct
FROM w JOIN listed l ON true
LEFT JOIN m ON m.window_end_ms = w.window_end_ms AND m.video_id = l.video_id
