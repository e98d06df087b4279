-- Per live video, total views over the ten latest 5-minute windows, labelled with UTC+8 clock time.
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
), recent AS (
  SELECT * FROM metrics
  WHERE window_end_ms IN (SELECT DISTINCT window_end_ms FROM metrics ORDER BY window_end_ms DESC LIMIT 10)
)
SELECT video_id,
       list(strftime(make_timestamp((window_end_ms + 28800000) * 1000), '%H:%M') ORDER BY window_end_ms) AS labels,
       list(total_views ORDER BY window_end_ms) AS vals
FROM recent GROUP BY video_id
