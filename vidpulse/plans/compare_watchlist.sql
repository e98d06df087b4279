-- The live watchlist side by side per 5-minute window sliding by 2 minutes.
WITH listed AS (
  SELECT DISTINCT video_id FROM watchlist WHERE list_name = 'live'
), s AS (
  SELECT video_id, views, ts_ms FROM view_snapshots
  WHERE views IS NOT NULL AND video_id IN (SELECT video_id FROM listed)
), assigned AS (
  -- 5-minute windows starting every 2 minutes: each row joins the three windows holding it
  SELECT video_id, views, (ts_ms // 120000 - i) * 120000 + 300000 AS window_end_ms, ts_ms
  FROM s, range(3) t(i)
), metrics AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth,
         (max(views) - min(views))::DOUBLE / nullif(max(views), 0)::DOUBLE AS growth_ratio
  FROM assigned WHERE ts_ms < window_end_ms GROUP BY window_end_ms, video_id
)
SELECT w.window_end_ms, l.video_id, m.total_views, m.growth,
       round((100.0::DOUBLE * m.growth / nullif(m.total_views, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS growth_pct
FROM (SELECT DISTINCT window_end_ms FROM metrics) w
JOIN listed l ON true
LEFT JOIN metrics m ON m.window_end_ms = w.window_end_ms AND m.video_id = l.video_id
