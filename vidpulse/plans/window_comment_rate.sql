-- Comments posted per video and 1-hour window (sliding by 30 minutes), beside the window's view metrics.
WITH c AS (
  SELECT video_id, (posted_s // 1800 - i) * 1800000 + 3600000 AS window_end_ms
  FROM bullet_comments, range(2) r(i)
), counts AS (
  SELECT window_end_ms, video_id, count(*) AS n_comments FROM c GROUP BY ALL
), v AS (
  SELECT video_id, views, (ts_ms // 1800000 - i) * 1800000 + 3600000 AS window_end_ms
  FROM view_snapshots, range(2) r(i) WHERE views IS NOT NULL
), m AS (
  SELECT window_end_ms, video_id, max(views) AS total_views, max(views) - min(views) AS growth FROM v GROUP BY ALL
)
SELECT counts.window_end_ms, counts.video_id, counts.n_comments, m.total_views, m.growth
FROM counts LEFT JOIN m USING (window_end_ms, video_id)
