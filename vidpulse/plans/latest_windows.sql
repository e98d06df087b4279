-- Metrics of the ten most recent 1-hour windows.
WITH s AS (
  SELECT video_id, views, ts_ms FROM view_snapshots WHERE views IS NOT NULL
), assigned AS (
  -- each row joins the two 1-hour windows (starts every 30 minutes) that hold it
  SELECT video_id, views, (ts_ms // 1800000 - i) * 1800000 + 3600000 AS window_end_ms
  FROM s, range(2) t(i)
), metrics AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth,
         (max(views) - min(views))::DOUBLE / nullif(max(views), 0)::DOUBLE AS growth_ratio
  FROM assigned GROUP BY window_end_ms, video_id
)
SELECT window_end_ms, video_id, total_views, growth FROM metrics
WHERE window_end_ms IN (SELECT DISTINCT window_end_ms FROM metrics ORDER BY window_end_ms DESC LIMIT 10)
