-- Live-list window totals with the page that serves them when replayed oldest first.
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
), ends AS (
  SELECT window_end_ms, row_number() OVER (ORDER BY window_end_ms) AS n FROM (SELECT DISTINCT window_end_ms FROM metrics)
)
SELECT CAST(greatest(e.n - 9, 1) AS INTEGER) AS page, m.window_end_ms, m.video_id, m.total_views
FROM metrics m JOIN ends e USING (window_end_ms)
