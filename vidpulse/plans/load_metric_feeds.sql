-- The metric feeds read back: one row per feed, window and video, percent at two decimals.
WITH listed AS (
  SELECT DISTINCT video_id FROM watchlist WHERE list_name = 'live'
), s AS (
  SELECT video_id, views, ts_ms FROM view_snapshots
  WHERE views IS NOT NULL AND video_id IN (SELECT video_id FROM listed)
), assigned AS (
  SELECT video_id, views, (ts_ms // 120000 - i) * 120000 + 300000 AS window_end_ms, ts_ms
  FROM s, range(3) t(i)
), metrics AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth,
         (max(views) - min(views))::DOUBLE / nullif(max(views), 0)::DOUBLE AS growth_ratio
  FROM assigned WHERE ts_ms < window_end_ms GROUP BY window_end_ms, video_id
), triples AS (
  SELECT 'views' AS feed, window_end_ms, video_id, total_views::VARCHAR AS value FROM metrics
  UNION ALL SELECT 'growth', window_end_ms, video_id, growth::VARCHAR FROM metrics
  UNION ALL SELECT 'ratio', window_end_ms, video_id,
         CASE WHEN growth_ratio IS NULL THEN 'NaN'
              ELSE printf('%.2f', round((100.0::DOUBLE * growth / nullif(total_views, 0))::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE) END
  FROM metrics
)
SELECT feed, window_end_ms, video_id, CASE WHEN value = 'NaN' THEN NULL ELSE value::DOUBLE END AS value FROM triples
