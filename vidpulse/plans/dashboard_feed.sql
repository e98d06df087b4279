-- The serving table after the stream: live metric rows of the ten latest 5-minute windows.
WITH listed AS (
  SELECT DISTINCT video_id FROM watchlist WHERE list_name = 'live'
), s AS (
  SELECT video_id, views, ts_ms FROM view_snapshots
  WHERE views IS NOT NULL AND video_id IN (SELECT video_id FROM listed)
), a AS (
  SELECT video_id, views, ts_ms, (ts_ms // 120000 - i) * 120000 + 300000 AS window_end_ms FROM s, range(3) r(i)
), m AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth
  FROM a WHERE ts_ms < window_end_ms GROUP BY ALL
)
SELECT * FROM m
WHERE window_end_ms IN (SELECT DISTINCT window_end_ms FROM m ORDER BY window_end_ms DESC LIMIT 10)
